SELECT file_path, feed,
       first_value(file_path) OVER (PARTITION BY feed, file_bytes ORDER BY received_at, file_path) AS original_path,
       octet_length(file_bytes) AS size_bytes
FROM landing_files
WHERE octet_length(file_bytes) > 0
QUALIFY file_path <> original_path
