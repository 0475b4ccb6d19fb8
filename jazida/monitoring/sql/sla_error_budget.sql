-- Each table's stale time per month, from the gap after every single load.
WITH
    loads AS (
        SELECT
            camada, tabela, timezone('UTC', modified_at) AS loaded,
            loaded + to_hours(CASE camada WHEN 'bronze' THEN 1 WHEN 'silver' THEN 4 ELSE 24 END)
                AS stale_from
        FROM arquivos_lake
        WHERE camada IN ('bronze', 'silver', 'gold') AND loaded < TIMESTAMP '2026-09-06'
    ),
    gaps AS (
        SELECT *, lead(loaded, 1, TIMESTAMP '2026-09-06')
            OVER (PARTITION BY camada, tabela ORDER BY loaded) AS next_load
        FROM loads
    ),
    months AS (
        SELECT *, unnest(range(date_trunc('month', loaded), next_load, INTERVAL 1 MONTH)) AS month
        FROM gaps
    ),
    pieces AS (
        SELECT
            camada, tabela, strftime(month, '%Y-%m') AS ano_mes,
            epoch_us(least(next_load, month + INTERVAL 1 MONTH)) AS until,
            until - epoch_us(greatest(loaded, month)) AS observed,
            greatest(until - epoch_us(greatest(stale_from, month)), 0) AS stale
        FROM months
    )
SELECT
    camada, tabela, ano_mes, sum(observed) / 3.6e9 AS observed_hours,
    sum(stale) / 3.6e9 AS stale_hours, max(stale) / 3.6e9 AS longest_stale_hours,
    1 - stale_hours / observed_hours AS attainment,
    stale_hours / (0.005 * observed_hours) AS budget_used, 200 * sum(stale) <= sum(observed) AS met
FROM pieces
GROUP BY camada, tabela, ano_mes
