-- Calendar-month returns beside the compounded factors.
-- uses: monthly_bars, daily_factors
WITH factors AS (
  SELECT year(date) AS year, month(date) AS month, count(*) AS days,
         product(1 + COLUMNS('mkt_rf|smb|hml|rmw|cma')) - 1
  FROM daily_factors
  GROUP BY ALL
)
SELECT this.ticker, this.year, this.month, this.close,
       this.close / nullif(previous.close, 0) - 1 AS month_return,
       mkt_rf, smb, hml, rmw, cma, coalesce(factors.days, 0) AS factor_days
FROM monthly_bars this
LEFT JOIN monthly_bars previous ON previous.ticker = this.ticker
  AND previous.year * 12 + previous.month + 1 = this.year * 12 + this.month
LEFT JOIN factors ON factors.year = this.year AND factors.month = this.month
WHERE this.close IS NOT NULL
