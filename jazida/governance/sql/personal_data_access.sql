-- The reads of customer sources and of the tables that they feed.
WITH RECURSIVE
    reads AS (
        SELECT DISTINCT query_id, executed_at, usuario, papel, unnest(objetos_lidos) AS objeto
        FROM historico_acessos
    ),
    personal(objeto) AS (
        SELECT objeto FROM reads WHERE starts_with(objeto, 'bronze.cliente.')
        UNION
        SELECT fed FROM personal JOIN $feeding_edges ON feeder = objeto
    )
SELECT
    reads.usuario, reads.papel,
    count(*) AS table_reads,
    count(forbidden.usuario) AS forbidden_reads,
    max(reads.executed_at) AS last_read_at
FROM reads
JOIN personal USING (objeto)
LEFT JOIN $access_rights_audit AS forbidden USING (query_id, objeto)
GROUP BY ALL
