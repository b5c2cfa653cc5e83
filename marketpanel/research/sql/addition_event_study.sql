-- The mean abnormal return around additions to an index.
-- uses: membership_history, factor_panel
WITH days AS (
  SELECT ticker, date, return_1 - mkt_rf AS abnormal,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS day_no
  FROM factor_panel
), events AS (
  SELECT ticker, min(day_no) AS day_zero
  FROM membership_history JOIN days USING (ticker)
  WHERE NOT founding AND date - joined_at::DATE BETWEEN 0 AND 7
  GROUP BY list_id, ticker, spell
), offsets AS (
  SELECT (day_no - day_zero)::INT AS day_offset, count(*) AS event_count,
         avg(abnormal) AS mean_abnormal
  FROM events JOIN days USING (ticker)
  WHERE abs(day_no - day_zero) <= 10 AND abnormal IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(mean_abnormal) OVER (ORDER BY day_offset) AS cumulative_abnormal FROM offsets
