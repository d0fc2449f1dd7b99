-- Each symbol's ten newest clean bars, rounded to two decimals.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1)
SELECT symbol, date, round(open, 2) AS open, round(high, 2) AS high, round(low, 2) AS low,
       round(close, 2) AS close, round(volume, 2) AS volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars) t
WHERE rn <= 10
