-- The upload logs that are JSON objects with an array of strings, and those paths.
WITH documents AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM upload_logs
)
SELECT log_id, run_id, saved_at, json_extract_string(document, '$.uploaded[*]') AS paths
FROM documents
WHERE json_type(document, '$.uploaded') = 'ARRAY'
  AND len(list_filter(json_type(document, '$.uploaded[*]'), lambda kind: kind <> 'VARCHAR')) = 0
