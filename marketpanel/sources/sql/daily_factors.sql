-- The newest sound line of each date since 2000, as fractions.
WITH lines AS (
  SELECT *, list_transform(string_split(line_text, ','),
                           lambda field: regexp_replace(field, '^\s+|\s+$', '', 'g')) AS fields
  FROM factor_lines
), sound AS (
  SELECT *, try_strptime(fields[1], '%Y%m%d')::DATE AS date,
         list_transform(fields[2:], lambda field: try_cast(field AS DOUBLE) / 100) AS fractions
  FROM lines
  WHERE regexp_full_match(array_to_string(fields, ','), '\d{8}(,-?\d+(\.\d+)?){6}')
)
SELECT date, fractions[1] AS mkt_rf, fractions[2] AS smb, fractions[3] AS hml,
       fractions[4] AS rmw, fractions[5] AS cma
FROM sound
WHERE date >= DATE '2000-01-01'
QUALIFY row_number() OVER (
  PARTITION BY date ORDER BY released_at DESC, release_id DESC, line_no DESC) = 1
