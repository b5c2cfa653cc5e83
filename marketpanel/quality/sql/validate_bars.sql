-- The delivered bars that break a rule, with the rules' names.
WITH bars AS (SELECT *, [open, high, low, close, adj_close] AS prices FROM price_bars)
SELECT fetch_id, ticker, date, concat_ws(',',
  CASE WHEN ticker IS NULL OR date IS NULL THEN 'null_key' END,
  CASE WHEN NOT regexp_full_match(ticker, '[A-Z0-9.-]+') THEN 'bad_ticker' END,
  CASE WHEN isodow(date) > 5 THEN 'weekend' END,
  CASE WHEN len([p FOR p IN prices IF isinf(p)]) > 0 THEN 'infinite' END,
  CASE WHEN len([p FOR p IN prices IF NOT isnan(p)]) = 0 AND volume IS NULL THEN 'empty' END,
  CASE WHEN len([p FOR p IN prices IF isfinite(p) AND p <= 0]) > 0 THEN 'non_positive' END,
  CASE WHEN isfinite(high) AND isfinite(low) AND high < low THEN 'high_below_low' END,
  CASE WHEN volume < 0 THEN 'negative_volume' END) AS reasons
FROM bars
WHERE reasons <> ''
