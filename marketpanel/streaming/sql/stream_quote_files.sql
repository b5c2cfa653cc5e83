-- The load report of every vendor file.
-- uses: quote_lines
SELECT file_id, quote_files.ticker,
       CASE WHEN count(line_no) > 0 THEN 'loaded' ELSE 'rejected' END AS status,
       count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (line_no > 1 AND NOT is_valid) AS rejected_lines,
       min(date) FILTER (is_valid) AS first_date, max(date) FILTER (is_valid) AS last_date
FROM quote_files LEFT JOIN quote_lines USING (file_id)
GROUP BY ALL
