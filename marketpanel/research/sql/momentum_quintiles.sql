-- Monthly fifths by the quarterly return, and their next month.
-- uses: daily_returns
WITH months AS (
  SELECT ticker, year(date)::INT AS year, month(date)::INT AS month,
         last(return_63 ORDER BY date) AS signal,
         last(adj_close ORDER BY date) FILTER (adj_close > 0) AS price
  FROM daily_returns
  GROUP BY ALL
), placed AS (
  SELECT this.year, this.month, this.signal, later.price / this.price - 1 AS outcome,
         row_number() OVER (market ORDER BY round(this.signal, 12), this.ticker) - 1 AS place,
         count(*) OVER market AS signals
  FROM months this
  LEFT JOIN months later ON later.ticker = this.ticker
    AND later.year * 12 + later.month = this.year * 12 + this.month + 1
  WHERE this.signal IS NOT NULL
  WINDOW market AS (PARTITION BY this.year, this.month)
)
SELECT year, month, (5 * place // signals + 1)::INT AS quintile, count(*) AS ticker_count,
       avg(signal) AS mean_signal, count(outcome) AS held_count, avg(outcome) AS next_return
FROM placed
WHERE signals >= 5
GROUP BY ALL
