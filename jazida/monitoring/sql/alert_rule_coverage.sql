-- Each rule with the results of the test that it names.
SELECT
    posicao, alert_name, test_name,
    count(run_id) > 0 AS test_exists,
    count(run_id) AS results,
    count(*) FILTER (lower(status) IN ('warn', 'error', 'fail')) AS fired,
    max(run_at) FILTER (lower(status) IN ('warn', 'error', 'fail')) AS last_fired_at
FROM regras_alerta
LEFT JOIN resultados_testes
    ON starts_with(unique_id, 'test.') AND string_split(unique_id, '.')[-1] = test_name
WHERE test_name <> ''
GROUP BY ALL
