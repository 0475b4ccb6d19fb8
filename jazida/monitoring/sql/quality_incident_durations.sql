-- Bad results grouped by the good result that follows them.
WITH
    decided AS (
        SELECT *, lower(status) IN ('error', 'fail') AS is_bad
        FROM resultados_testes
        WHERE lower(status) IN ('error', 'fail', 'pass', 'success', 'warn')
    ),
    followed AS (
        SELECT *, min(if(is_bad, NULL, struct_pack(run_at, run_id))) OVER (
            PARTITION BY unique_id ORDER BY run_at DESC, run_id DESC
        ) AS next_good
        FROM decided
    )
SELECT
    unique_id,
    first(run_id ORDER BY run_at, run_id) AS first_run_id,
    min(run_at) AS opened_at,
    count(*) AS failed_runs,
    min(next_good.run_at) AS resolved_at,
    (epoch_us(resolved_at) - epoch_us(opened_at)) / 3.6e9 AS hours_open
FROM followed
WHERE is_bad
GROUP BY unique_id, next_good
