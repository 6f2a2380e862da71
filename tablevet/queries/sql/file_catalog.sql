-- The CSV files of every folder.
SELECT folder, file_name, left(file_name, -4) AS table_name,
    folder || '/' || file_name AS relative_path, octet_length(raw_bytes) AS size_bytes
FROM landed_files WHERE ends_with(file_name, '.csv')
