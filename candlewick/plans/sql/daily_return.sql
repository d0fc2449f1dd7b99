-- Close over the previous bar's close, minus one.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1)
SELECT symbol, date,
       close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS daily_return
FROM bars
