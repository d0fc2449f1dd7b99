-- Candles of usable binance pages (status 200, a JSON array of arrays),
-- one per (pair, date) from the page fetched last, ties to the larger page id.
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
