-- The columns in which each file differs from its table's previous one.
WITH
    files AS (
        SELECT *, lag(colunas) OVER (PARTITION BY camada, tabela ORDER BY modified_at, caminho) AS earlier
        FROM arquivos_lake
        WHERE colunas IS NOT NULL
        QUALIFY earlier IS NOT NULL
    ),
    one AS (SELECT caminho, unnest(earlier, recursive := true) FROM files),
    two AS (SELECT caminho, unnest(colunas, recursive := true) FROM files)
SELECT
    camada, tabela, caminho, modified_at, nome AS column_name,
    CASE WHEN one.tipo IS NULL THEN 'added' WHEN two.tipo IS NULL THEN 'removed' ELSE 'retyped' END
        AS change,
    one.tipo AS old_type, two.tipo AS new_type, change <> 'added' AS breaking
FROM one FULL JOIN two USING (caminho, nome) JOIN files USING (caminho)
WHERE one.tipo IS DISTINCT FROM two.tipo
