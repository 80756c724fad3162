SELECT folder, arg_min(file_id, (NOT contains(lower(file_name), 'public'), -size_bytes, file_name)) AS file_id,
       arg_min(file_name, (NOT contains(lower(file_name), 'public'), -size_bytes, file_name)) AS file_name,
       arg_min(size_bytes, (NOT contains(lower(file_name), 'public'), -size_bytes, file_name)) AS size_bytes
FROM source_files WHERE suffix(file_name, '.csv') GROUP BY folder
