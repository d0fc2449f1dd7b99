-- The request cursor behind each (fetch_id, page_no): the requested range for
-- page 0, else continued from page n-1 when that page is usable and non-empty.
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, page_no
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM exchange_pages) t
  WHERE rn = 1),
items AS (
  SELECT page_id, exchange, unnest(from_json(body, '["JSON"]')) AS item
  FROM one WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
shape AS (
  SELECT page_id,
         bool_and(json_type(item) = CASE exchange WHEN 'binance' THEN 'ARRAY' ELSE 'OBJECT' END) AS ok
  FROM items GROUP BY page_id),
cursors AS (
  SELECT o.fetch_id, o.page_no, o.exchange, o.pair,
         CASE o.exchange
           WHEN 'binance' THEN CAST(epoch_ms(CAST(o.range_start AS TIMESTAMP)) AS VARCHAR)
           ELSE strftime(o.range_end + 1, '%Y-%m-%d') || 'T00:00:00' END AS first_cursor,
         CASE WHEN o.status = 200 AND s.ok THEN
           CASE o.exchange
             WHEN 'binance' THEN CAST(CAST(json_extract_string(o.body, '$[#-1][0]') AS BIGINT)
                                      + 86400000 AS VARCHAR)
             ELSE substr(json_extract_string(o.body, '$[#-1].candle_date_time_kst'), 1, 10)
                  || 'T00:00:00' END
         END AS next_cursor
  FROM one o LEFT JOIN shape s USING (page_id))
SELECT c.fetch_id, c.page_no, c.exchange, c.pair,
       CASE WHEN c.page_no = 0 THEN c.first_cursor ELSE p.next_cursor END AS cursor
FROM cursors c
LEFT JOIN cursors p ON p.fetch_id = c.fetch_id AND p.page_no = c.page_no - 1
