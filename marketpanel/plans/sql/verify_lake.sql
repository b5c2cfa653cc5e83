-- uses: publish_manifest, readable_logs
SELECT run_id, file_path,
       CASE WHEN in_lake IS NULL THEN 'missing'
            WHEN saved_at IS NULL THEN 'unexpected'
            WHEN size_bytes <> found_bytes OR modified_at > saved_at THEN 'changed' END AS problem,
       size_bytes AS expected_bytes, found_bytes
FROM publish_manifest
JOIN (SELECT run_id, max(saved_at) AS saved_at FROM readable_logs GROUP BY run_id) USING (run_id)
FULL JOIN (
  SELECT DISTINCT run_id, './' || target_path AS file_path, size_bytes AS found_bytes, modified_at,
         true AS in_lake
  FROM lake_files
) USING (run_id, file_path)
WHERE problem IS NOT NULL
