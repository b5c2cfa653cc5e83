-- Each list's yearly return with today's members and with the members of each day.
-- uses: equal_weight_index, point_in_time_panel
WITH actual AS (
  SELECT list_id, date, avg(return_1) AS mean_return
  FROM point_in_time_panel
  WHERE abs(round(return_1, 10)) < 0.4e0
  GROUP BY ALL
)
SELECT list_id, year(date)::INT AS year, count(*) AS day_count,
       product(1 + index_return) - 1 AS hindsight_return,
       product(1 + mean_return) - 1 AS actual_return,
       hindsight_return - actual_return AS bias
FROM equal_weight_index JOIN actual USING (list_id, date)
GROUP BY list_id, year(date)
