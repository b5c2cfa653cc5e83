-- The wide sheets as one current bar per ticker and date.
WITH cells AS (
  SELECT fetch_id, fetched_at, date AS sheet_time, cell.ticker AS ticker, cell.measure AS measure,
         CASE WHEN isfinite(cell.amount) THEN cell.amount END AS amount
  FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM wide_sheets)
  WHERE date IS NOT NULL AND cell.ticker IS NOT NULL
    AND cell.measure IN ('Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume')
  QUALIFY row_number() OVER (
    PARTITION BY fetch_id, date, cell.ticker, cell.measure ORDER BY place DESC) = 1
), bars AS (
  SELECT ticker, sheet_time::DATE AS date,
         max(amount) FILTER (measure = 'Open') AS open,
         max(amount) FILTER (measure = 'High') AS high,
         max(amount) FILTER (measure = 'Low') AS low,
         max(amount) FILTER (measure = 'Close') AS close,
         max(amount) FILTER (measure = 'Adj Close') AS adj_close,
         try_cast(trunc(max(amount) FILTER (measure = 'Volume')) AS BIGINT) AS volume
  FROM cells
  GROUP BY ticker, sheet_time, fetch_id, fetched_at
  QUALIFY row_number() OVER (
    PARTITION BY ticker, sheet_time::DATE
    ORDER BY fetched_at DESC, fetch_id DESC, sheet_time DESC) = 1
)
SELECT *, year(date)::INT AS year, month(date)::INT AS month
FROM bars
WHERE coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
