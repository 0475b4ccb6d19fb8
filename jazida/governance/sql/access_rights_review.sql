-- The logged tables that each role may read, and those that it read in the last ninety days.
WITH
    reads AS (SELECT papel, executed_at, unnest(objetos_lidos) AS objeto FROM historico_acessos),
    objects AS (
        SELECT objeto, string_split(objeto, '.')[1] AS layer, string_split(objeto, '.')[2] AS domain
        FROM (SELECT objeto FROM reads UNION SELECT objeto_escrito FROM historico_acessos)
        WHERE objeto IS NOT NULL
    ),
    rights AS (
        SELECT *, unnest(['ADMIN', 'AUDITOR', 'TRANSFORM']) AS papel FROM objects
        UNION ALL SELECT *, 'INGEST' FROM objects WHERE layer = 'bronze'
        UNION ALL SELECT *, 'ML' FROM objects WHERE layer IN ('silver', 'gold')
        UNION ALL SELECT *, 'BI_READER' FROM objects WHERE layer = 'gold'
        UNION ALL SELECT *, 'DOMAIN_' || upper(domain) || '_READER'
            FROM objects WHERE layer = 'silver' AND domain IS NOT NULL
    ),
    used AS (
        SELECT DISTINCT papel, objeto, true AS was_read
        FROM reads
        WHERE executed_at >= TIMESTAMPTZ '2026-06-08 00:00:00+00'
    )
SELECT
    papel, layer, domain,
    count(*) AS tables_allowed, count(was_read) AS tables_read, count(was_read) = 0 AS is_unused
FROM rights LEFT JOIN used USING (papel, objeto)
GROUP BY ALL
