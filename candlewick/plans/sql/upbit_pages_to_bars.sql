-- Candles of usable upbit pages (status 200, a JSON array of objects) dated on
-- or after the requested start, one per (pair, date) from the page fetched last.
WITH pages AS (
  SELECT * FROM exchange_pages
  WHERE exchange = 'upbit' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
items AS (
  SELECT page_id, pair, fetched_at, range_start, unnest(from_json(body, '["JSON"]')) AS item
  FROM pages),
shaped AS (
  SELECT page_id FROM items GROUP BY page_id HAVING bool_and(json_type(item) = 'OBJECT')),
candles AS (
  SELECT i.page_id, i.pair, i.fetched_at,
         CAST(substr(json_extract_string(item, '$.candle_date_time_kst'), 1, 10) AS DATE) AS date,
         CAST(json_extract(item, '$.opening_price') AS DOUBLE) AS open,
         CAST(json_extract(item, '$.high_price') AS DOUBLE) AS high,
         CAST(json_extract(item, '$.low_price') AS DOUBLE) AS low,
         CAST(json_extract(item, '$.trade_price') AS DOUBLE) AS close,
         CAST(json_extract(item, '$.candle_acc_trade_volume') AS DOUBLE) AS volume,
         i.range_start
  FROM items i JOIN shaped USING (page_id))
SELECT pair, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY pair, date ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM candles WHERE date >= range_start) t
WHERE rn = 1
