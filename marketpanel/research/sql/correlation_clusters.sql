-- The connected components of the pairs correlated by 0.45 or more.
-- uses: member_correlations
WITH RECURSIVE pairs AS (
  SELECT ticker_a AS ticker, ticker_b AS other, correlation FROM member_correlations
  UNION ALL SELECT ticker_b, ticker_a, correlation FROM member_correlations
), nodes AS (
  SELECT ticker, count(DISTINCT other) FILTER (correlation >= 0.45e0) AS link_count
  FROM pairs
  GROUP BY ticker
), reached AS (
  SELECT ticker, ticker AS member FROM nodes
  UNION
  SELECT reached.ticker, other
  FROM reached JOIN pairs ON pairs.ticker = member AND correlation >= 0.45e0
)
SELECT ticker, min(member) AS cluster, count(*) AS cluster_size, link_count
FROM reached JOIN nodes USING (ticker)
GROUP BY ALL
