-- Reads and bytes per month, role and schema.
WITH
    named AS (
        SELECT *, list_unique(objetos_lidos) AS n, unnest(list_distinct(objetos_lidos)) AS objeto
        FROM (SELECT DISTINCT * FROM historico_acessos)
    ),
    reads AS (
        SELECT *, bytes_lidos // n + (row_number() OVER in_order <= bytes_lidos % n)::INT AS bytes
        FROM named
        WINDOW in_order AS (PARTITION BY query_id ORDER BY objeto)
    )
SELECT
    strftime(timezone('UTC', executed_at), '%Y-%m') AS ano_mes, papel,
    string_split(objeto, '.')[1] AS layer, string_split(objeto, '.')[2] AS domain,
    count(*) AS table_reads, coalesce(sum(bytes), 0)::BIGINT AS bytes_read
FROM reads
GROUP BY ALL
