-- Per exchange and symbol: decoded candles and how many keys were new to that
-- exchange's store (binance starts from every landed key, upbit from none).
WITH b AS (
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
u AS (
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
),
fetched AS (
  SELECT 'binance' AS exchange, m.symbol, b.date FROM b
  JOIN symbol_map m ON m.exchange = 'binance' AND m.pair = b.pair
  UNION ALL
  SELECT 'upbit', m.symbol, u.date FROM u
  JOIN symbol_map m ON m.exchange = 'upbit' AND m.pair = u.pair)
SELECT exchange, symbol, count(*) AS fetched,
       sum(CASE WHEN exchange = 'binance' AND EXISTS (
             SELECT 1 FROM price_bars p WHERE p.symbol = f.symbol AND p.date = f.date)
           THEN 0 ELSE 1 END) AS stored_new
FROM fetched f GROUP BY exchange, symbol
