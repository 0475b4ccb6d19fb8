-- Live files by the tier that their age calls for.
WITH files AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2026-09-06 00:00:00+00') - epoch_us(modified_at)) // 86400000000 AS days
    FROM arquivos_lake
    WHERE replaced_at IS NULL
)
SELECT
    camada, tabela,
    CASE
        WHEN camada = 'bronze' AND days >= 90 THEN 'GLACIER_IR'
        WHEN camada = 'bronze' AND days >= 30 THEN 'STANDARD_IA'
        WHEN camada = 'silver' AND days >= 730 THEN 'PAST_RETENTION'
        WHEN camada = 'gold' AND days >= 1825 THEN 'PAST_RETENTION'
        ELSE 'STANDARD'
    END AS tier,
    count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, min(modified_at) AS oldest_at
FROM files
GROUP BY ALL
