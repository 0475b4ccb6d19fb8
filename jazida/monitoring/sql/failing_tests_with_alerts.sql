-- Warning and failing results with their alerts.
WITH
    alerts AS (SELECT test_name, arg_max(alert_name, posicao) AS alert FROM regras_alerta GROUP BY ALL),
    results AS (SELECT *, string_split(unique_id, '.')[-1] AS test_name FROM resultados_testes)
SELECT
    run_id, unique_id, test_name, upper(status) AS status,
    regexp_replace(coalesce(message, ''), '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS message,
    coalesce(alert, 'n/a') AS alert_name,
    lower(status) <> 'warn' AS blocking
FROM results LEFT JOIN alerts USING (test_name)
WHERE lower(status) IN ('warn', 'error', 'fail')
