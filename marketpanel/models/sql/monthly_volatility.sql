-- Each ticker's realized volatility in a month, and in the month after.
-- uses: limited_returns
WITH months AS (
  SELECT ticker, year(date)::INT AS year, month(date)::INT AS month,
         sqrt(252 * avg(return_1 * return_1)) AS volatility
  FROM limited_returns
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT this.ticker, this.year, this.month, this.volatility AS this_month,
       later.volatility AS next_month
FROM months this
LEFT JOIN months later ON later.ticker = this.ticker
  AND later.year * 12 + later.month = this.year * 12 + this.month + 1
