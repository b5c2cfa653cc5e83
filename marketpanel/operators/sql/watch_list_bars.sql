-- One bar per row and symbol of the wide frames, without the empty ones.
WITH cells AS (
  UNPIVOT (SELECT row_number() OVER () AS row_id, * FROM prices_wide WHERE date IS NOT NULL)
  ON COLUMNS('.*__.*') INTO NAME name VALUE amount
), finite AS (
  SELECT *, split_part(name, '__', 1) AS measure, upper(split_part(name, '__', 2)) AS ticker
  FROM cells
  WHERE isfinite(amount) AND (measure <> 'volume' OR try_cast(trunc(amount) AS BIGINT) IS NOT NULL)
)
SELECT fetch_id, date AS sheet_time, date::DATE AS date, ticker,
       max(amount) FILTER (measure = 'open') AS open,
       max(amount) FILTER (measure = 'high') AS high,
       max(amount) FILTER (measure = 'low') AS low,
       max(amount) FILTER (measure = 'close') AS close,
       max(amount) FILTER (measure = 'adj_close') AS adj_close,
       trunc(max(amount) FILTER (measure = 'volume'))::BIGINT AS volume
FROM finite
GROUP BY row_id, fetch_id, finite.date, ticker
