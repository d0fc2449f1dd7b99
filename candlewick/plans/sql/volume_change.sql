-- Volume over the previous volume, minus one; infinity after a zero volume.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1)
SELECT symbol, date,
       CASE WHEN prev IS NULL THEN NULL
            WHEN prev = 0 THEN CASE WHEN volume > 0 THEN 'Infinity'::DOUBLE END
            ELSE volume / prev - 1 END AS volume_change
FROM (SELECT *, lag(volume) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM bars) t
