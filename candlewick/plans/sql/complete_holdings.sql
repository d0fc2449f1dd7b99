-- Per account, the latest snapshot's risky weights and the implied cash.
WITH legs AS (
  SELECT universe_id, max(CASE WHEN position = 0 THEN symbol END) AS sym0,
         max(CASE WHEN position = 1 THEN symbol END) AS sym1
  FROM universes GROUP BY universe_id),
latest AS (SELECT account_id, max(as_of) AS as_of FROM holdings GROUP BY account_id),
snap AS (
  SELECT h.account_id, h.universe_id, h.as_of,
         coalesce(max(CASE WHEN h.symbol = l.sym0 THEN h.weight END), 0.0) AS w0,
         coalesce(max(CASE WHEN h.symbol = l.sym1 THEN h.weight END), 0.0) AS w1
  FROM holdings h JOIN latest USING (account_id, as_of) JOIN legs l USING (universe_id)
  GROUP BY h.account_id, h.universe_id, h.as_of)
SELECT account_id, universe_id, as_of, w0, w1, greatest(0.0, 1 - w0 - w1) AS cash,
       w0 + w1 > 1 AS over_allocated
FROM snap
