-- Files and bytes per run, zone and dataset.
WITH files AS (
  SELECT DISTINCT run_id, file_path, size_bytes, string_split(file_path, '/') AS steps
  FROM zone_files
  WHERE regexp_full_match(file_path, '\./data/[^/]+/\d{4}/[^/]+\.parquet')
)
SELECT run_id,
       CASE WHEN contains(steps[3], 'unprocessed') THEN 'unprocessed' ELSE 'processed' END AS zone,
       regexp_replace(steps[5][:-9], '_\d{4}_\d\d?$', '') AS dataset,
       count(*) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (coalesce(size_bytes, 0) <= 0) AS suspect_files,
       min(steps[4]::INT) AS first_year, max(steps[4]::INT) AS last_year
FROM files
GROUP BY ALL
