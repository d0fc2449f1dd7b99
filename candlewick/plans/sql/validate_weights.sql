-- Per strategy and published date: legs, nulls, foreign symbols and the weight sum.
WITH legs AS (
  SELECT universe_id, max(CASE WHEN position = 0 THEN symbol END) AS sym0,
         max(CASE WHEN position = 1 THEN symbol END) AS sym1
  FROM universes GROUP BY universe_id),
rows AS (SELECT DISTINCT strategy_id, universe_id, date, symbol, weight FROM target_weights),
tagged AS (
  SELECT r.*, l.sym0, l.sym1,
         coalesce(r.symbol = l.sym0 OR r.symbol = l.sym1 OR r.symbol = 'CASH', false) AS is_leg
  FROM rows r LEFT JOIN legs l USING (universe_id)),
agg AS (
  SELECT strategy_id, date,
         count(DISTINCT CASE WHEN is_leg THEN symbol END)::INT AS n_legs,
         count(DISTINCT CASE WHEN is_leg AND weight IS NULL THEN symbol END)::INT AS null_legs,
         count(DISTINCT CASE WHEN NOT is_leg THEN symbol END)::INT AS "foreign",
         coalesce(max(CASE WHEN symbol = sym0 THEN weight END), 0.0)
           + coalesce(max(CASE WHEN symbol = sym1 THEN weight END), 0.0)
           + coalesce(max(CASE WHEN symbol = 'CASH' THEN weight END), 0.0) AS weight_sum,
         coalesce(min(CASE WHEN is_leg THEN weight END), 0.0) AS min_w
  FROM tagged GROUP BY strategy_id, date)
SELECT strategy_id, date, n_legs, null_legs, "foreign", weight_sum,
       n_legs = 3 AND null_legs = 0 AND "foreign" = 0 AND min_w >= 0
         AND abs(weight_sum - 1) <= 1e-6 + 1e-12 AS valid
FROM agg
