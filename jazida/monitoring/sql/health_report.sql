-- The items of the health report.
WITH
    latest AS (SELECT run_id FROM resultados_testes ORDER BY run_at DESC, run_id DESC LIMIT 1),
    outcomes AS (
        SELECT run_id, CASE
            WHEN lower(status) IN ('pass', 'success') THEN 'PASS'
            WHEN lower(status) = 'warn' THEN 'WARN'
            WHEN lower(status) IN ('error', 'fail') THEN 'ERROR'
            ELSE 'SKIP'
        END AS item
        FROM resultados_testes JOIN latest USING (run_id)
    )
SELECT 'counts' AS section, item, count(run_id)::VARCHAR AS value
FROM (SELECT unnest(['PASS', 'WARN', 'ERROR', 'SKIP']) AS item) LEFT JOIN outcomes USING (item)
GROUP BY item
UNION ALL
SELECT 'failing', unique_id, alert_name FROM $failing_tests_with_alerts JOIN latest USING (run_id)
UNION ALL
SELECT 'gold', 'max_ano_mes', coalesce(max(ano_mes), 'unknown') FROM $revenue_orders
UNION ALL
SELECT 'bronze', tabela, strftime(timezone('UTC', newest_file_at), '%Y-%m-%d %H:%M:%S')
FROM $bronze_freshness_gate
WHERE file_count > 0
