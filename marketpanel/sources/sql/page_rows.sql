-- Every member row of every index page. Decodes the common entities only.
WITH tables AS (
  SELECT page_id, list_id, fetched_at,
         regexp_extract(
           regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
           '(?s)<(?i:table)[^>]*\s(?i:class)\s*=\s*["'']wikitable sortable["''][^>]*>'
             || '(.*?)</(?i:table)>',
           1) AS body
  FROM constituent_pages
), table_rows AS (
  SELECT page_id, list_id, fetched_at, row_no,
         list_transform(
           regexp_extract_all(markup, '(?is)<td(?:\s[^>]*)?>(.*?)</td>', 1),
           lambda cell: cell.regexp_replace('<[^>]*>', '', 'g').replace('&nbsp;', chr(160))
             .replace('&#46;', '.').replace('&amp;', '&').replace(chr(10), '')) AS cells
  FROM tables,
       unnest(regexp_extract_all(body, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1))
         WITH ORDINALITY AS found(markup, row_no)
)
SELECT page_id, list_id, fetched_at,
       (row_number() OVER (PARTITION BY page_id ORDER BY row_no))::INT AS position,
       cells[1] AS ticker, trim(cells[3], ' ') AS sector
FROM table_rows
WHERE row_no > 1 AND len(cells) > 0
