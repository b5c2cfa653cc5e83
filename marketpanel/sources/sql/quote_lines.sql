-- Every non-blank line of the accepted vendor files, typed, and whether it is valid.
WITH files AS (
  SELECT *, regexp_split_to_array(body, '\r?\n') AS lines,
         list_transform(string_split(lines[1], ','),
                        lambda name: replace(lower(trim(name, ' ')), ' ', '_')) AS header
  FROM quote_files
), split AS (
  SELECT file_id, ticker, landed_at, line_no, header,
         list_transform(string_split(line, ','), lambda field: trim(field, ' ')) AS fields
  FROM files, unnest(lines) WITH ORDINALITY AS found(line, line_no)
  WHERE ticker IS NOT NULL AND list_contains(header, 'date') AND trim(line, ' ') <> ''
), picked AS (
  SELECT *, fields[list_position(header, 'date')] AS day,
         list_transform(
           ['open', 'high', 'low', 'close', 'adj_close', 'volume'],
           lambda name: nullif(nullif(nullif(
             fields[list_position(header, name)], ''), 'null'), 'NaN')
         ) AS texts
  FROM split
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
              WHEN regexp_matches(day, '^\d{4}-\d\d-\d\d') THEN try_strptime(day[:10], '%Y-%m-%d')
         END::DATE AS date,
         list_transform(texts[:5], lambda text: CASE
           WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN try_cast(text AS DOUBLE)
         END) AS prices,
         CASE WHEN regexp_full_match(texts[6], '-?\d+(\.0+)?')
              THEN try_cast(split_part(texts[6], '.', 1) AS BIGINT) END AS volume
  FROM picked
)
SELECT file_id, ticker, landed_at, line_no, date, prices[1] AS open, prices[2] AS high,
       prices[3] AS low, prices[4] AS close, prices[5] AS adj_close, volume,
       line_no > 1 AND len(fields) = len(header) AND date IS NOT NULL
         AND list_count(texts) = list_count(prices) + (volume IS NOT NULL)::INT AS is_valid
FROM typed
