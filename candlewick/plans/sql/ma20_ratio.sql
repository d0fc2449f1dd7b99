-- Mean of the last 20 closes over the current close, minus one; needs 20 bars.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1)
SELECT symbol, date,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w / NULLIF(close, 0) - 1 END AS ma20_ratio
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
