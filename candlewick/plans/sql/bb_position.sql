-- Position of the close within mean +- 2 sample std of the last twenty closes.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1),
bands AS (
  SELECT symbol, date, close, count(close) OVER w AS n, avg(close) OVER w AS m,
         stddev_samp(close) OVER w AS s
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, date,
       CASE WHEN n = 20 AND s > 0 THEN (close - (m - 2 * s)) / ((m + 2 * s) - (m - 2 * s)) END
         AS bb_position
FROM bands
