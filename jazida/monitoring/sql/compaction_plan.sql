-- The folders whose live files would fit into fewer.
SELECT
    coalesce(array_to_string(string_split(caminho, '/')[:-2], '/'), '') AS folder,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 134217728) AS small_files,
    greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files
FROM arquivos_lake
WHERE replaced_at IS NULL
GROUP BY folder
HAVING target_files < file_count
