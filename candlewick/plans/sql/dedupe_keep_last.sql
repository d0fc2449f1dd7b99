-- The last landed row per (symbol, date), nulls kept.
SELECT seq, symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM price_bars) t
WHERE rn = 1
