-- The share of each silver and gold schema's tables that bronze feeds.
WITH RECURSIVE
    named(objeto) AS (
        SELECT unnest(objetos_lidos) FROM historico_acessos
        UNION
        SELECT objeto_escrito FROM historico_acessos
    ),
    reached(node) AS (
        SELECT fed FROM $feeding_edges WHERE starts_with(feeder, 'bronze.')
        UNION
        SELECT fed FROM reached JOIN $feeding_edges ON feeder = node
    )
SELECT
    string_split(objeto, '.')[1] AS layer, string_split(objeto, '.')[2] AS domain,
    count(*) AS table_count, count(node) AS traced, traced / table_count AS coverage,
    coverage >= 0.9 AS met
FROM named LEFT JOIN reached ON node = objeto
WHERE layer IN ('silver', 'gold')
GROUP BY layer, domain
