-- The files that each run's newest readable log names.
-- uses: readable_logs
WITH final AS (
  SELECT * FROM readable_logs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, log_id DESC) = 1
), uploaded AS (
  SELECT run_id, file_path, count(*) AS times_uploaded, min(place)::INT AS first_position
  FROM final, unnest(paths) WITH ORDINALITY AS found(file_path, place)
  GROUP BY ALL
)
SELECT run_id, file_path,
       CASE WHEN contains(file_path, 'unprocessed') THEN 'unprocessed' ELSE 'processed' END AS zone,
       times_uploaded, first_position, listing.run_id IS NOT NULL AS listed, size_bytes
FROM uploaded LEFT JOIN (SELECT DISTINCT * FROM zone_files) listing USING (run_id, file_path)
