-- Keys with both a clean stored bar and a decoded binance candle whose values differ.
WITH bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL) t
  WHERE rn = 1),
decoded AS (
WITH pages AS (
  SELECT * FROM exchange_pages
  WHERE exchange = 'binance' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
items AS (
  SELECT page_id, pair, fetched_at, unnest(from_json(body, '["JSON"]')) AS item FROM pages),
shaped AS (
  SELECT page_id FROM items GROUP BY page_id HAVING bool_and(json_type(item) = 'ARRAY')),
candles AS (
  SELECT i.page_id, i.pair, i.fetched_at,
         CAST(to_timestamp(CAST(json_extract_string(item, '$[0]') AS BIGINT) / 1000) AS DATE) AS date,
         CAST(json_extract_string(item, '$[1]') AS DOUBLE) AS open,
         CAST(json_extract_string(item, '$[2]') AS DOUBLE) AS high,
         CAST(json_extract_string(item, '$[3]') AS DOUBLE) AS low,
         CAST(json_extract_string(item, '$[4]') AS DOUBLE) AS close,
         CAST(json_extract_string(item, '$[5]') AS DOUBLE) AS volume
  FROM items i JOIN shaped USING (page_id))
SELECT pair, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY pair, date ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM candles) t
WHERE rn = 1
),
fetched AS (
  SELECT m.symbol, d.* FROM decoded d
  JOIN symbol_map m ON m.exchange = 'binance' AND m.pair = d.pair)
SELECT b.symbol, b.date, b.close AS stored_close, f.close AS fetched_close,
       f.close / NULLIF(b.close, 0) - 1 AS close_rel_diff,
       ((f.open <> b.open)::INT + (f.high <> b.high)::INT + (f.low <> b.low)::INT
        + (f.close <> b.close)::INT + (f.volume <> b.volume)::INT) AS fields_differ
FROM bars b JOIN fetched f ON f.symbol = b.symbol AND f.date = b.date
WHERE f.open <> b.open OR f.high <> b.high OR f.low <> b.low OR f.close <> b.close
   OR f.volume <> b.volume
