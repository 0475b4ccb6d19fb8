-- The reads that a role's rights do not cover.
WITH
    reads AS (SELECT *, unnest(objetos_lidos) AS objeto FROM historico_acessos),
    named AS (SELECT *, string_split(objeto, '.') AS piece FROM reads WHERE objeto IS NOT NULL)
SELECT DISTINCT query_id, objeto, usuario, papel, executed_at
FROM named
WHERE (
    papel IN ('ADMIN', 'AUDITOR', 'TRANSFORM')
    OR papel = 'INGEST' AND piece[1] = 'bronze'
    OR papel = 'ML' AND piece[1] IN ('silver', 'gold')
    OR papel = 'BI_READER' AND piece[1] = 'gold'
    OR papel = 'DOMAIN_' || upper(piece[2]) || '_READER' AND piece[1] = 'silver'
) IS NOT TRUE
