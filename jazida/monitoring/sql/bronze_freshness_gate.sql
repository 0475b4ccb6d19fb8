-- Each bronze table graded by the age of its newest file.
WITH files AS (
    SELECT tabela, modified_at FROM arquivos_lake WHERE camada = 'bronze' AND replaced_at IS NULL
    UNION ALL
    SELECT unnest(sources), NULL FROM regras_alerta
)
SELECT
    tabela, count(modified_at) AS file_count, max(modified_at) AS newest_file_at,
    (epoch_us(TIMESTAMPTZ '2026-09-06 00:00:00+00') - epoch_us(newest_file_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'OK' WHEN age_hours <= 48 THEN 'WARN' ELSE 'ERROR' END AS status
FROM files
WHERE tabela IS NOT NULL
GROUP BY tabela
