-- The superseded files past their layer's time-travel window.
SELECT
    caminho, camada, tabela, size_bytes,
    replaced_at + to_hours(24 * CASE camada WHEN 'bronze' THEN 1 WHEN 'silver' THEN 7 WHEN 'gold' THEN 90 END)
        AS expired_at
FROM arquivos_lake
WHERE expired_at < TIMESTAMPTZ '2026-09-06 00:00:00+00'
