-- The distinct deliveries of each clock hour.
-- uses: finite_deliveries
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS bar_count,
       count(*) FILTER (fetched_at::DATE - date > 1) AS late_count,
       max(fetched_at::DATE - date)::INT AS max_delay, count(*) - count(close) AS no_close
FROM (SELECT DISTINCT * FROM finite_deliveries)
GROUP BY ALL
