-- The files that are due and in no readable log, processed ones first, then by path.
-- uses: readable_logs
WITH due AS (
  SELECT DISTINCT run_id, file_path, split_part(file_path, '/', 3) AS zone,
         file_path[3:] AS target_path, size_bytes
  FROM zone_files
  WHERE regexp_full_match(file_path, '\./data/(processed|unprocessed)/[^/]+/[^/]+')
)
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY zone, file_path))::INT AS upload_order
FROM due
ANTI JOIN (SELECT run_id, unnest(paths) AS file_path FROM readable_logs) USING (run_id, file_path)
