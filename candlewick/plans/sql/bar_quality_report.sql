-- Per symbol landing and quality counts of the stored rows.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1),
base AS (
  SELECT symbol, count(*) AS landed, count(DISTINCT date) AS days,
         sum(CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                  OR volume IS NULL THEN 1 ELSE 0 END) AS null_rows,
         sum(CASE WHEN epoch(fetched_at) > epoch(date::TIMESTAMP) + 172800 THEN 1 ELSE 0 END)
           AS late_rows,
         min(date) AS first_date, max(date) AS last_date
  FROM price_bars GROUP BY symbol),
rev AS (
  SELECT symbol, sum(CASE WHEN v > 1 THEN 1 ELSE 0 END) AS revised_days FROM (
    SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS v
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL
    GROUP BY symbol, date) t
  GROUP BY symbol),
zero AS (SELECT symbol, sum(CASE WHEN volume = 0 THEN 1 ELSE 0 END) AS z FROM bars GROUP BY symbol)
SELECT b.symbol, b.landed, b.days, b.null_rows, coalesce(r.revised_days, 0) AS revised_days,
       b.late_rows, b.first_date, b.last_date,
       (b.last_date - b.first_date) + 1 - b.days AS missing_days,
       coalesce(z.z, 0) AS zero_volume_days, length(b.symbol) > 10 AS too_long
FROM base b LEFT JOIN rev r USING (symbol) LEFT JOIN zero z USING (symbol)
