-- The delays of order versions per load month.
WITH
    versions AS (
        SELECT *, timezone('UTC', extraido_em)::DATE AS loaded_on
        FROM (SELECT DISTINCT * FROM pedidos_vendas)
        WHERE data_pedido IS NOT NULL
    ),
    delays AS (
        SELECT
            strftime(loaded_on, '%Y-%m') AS load_month,
            (loaded_on - data_pedido)::INT AS delay,
            date_diff('month', data_pedido, loaded_on) AS months_behind,
            100 * count(*) OVER (PARTITION BY load_month ORDER BY delay)
                >= 95 * count(*) OVER (PARTITION BY load_month) AS covers
        FROM versions
    )
SELECT
    load_month, count(*) AS versions,
    count(*) FILTER (delay > 3) AS late_for_silver,
    count(*) FILTER (months_behind > 3) AS late_for_gold,
    max(delay) AS max_delay_days,
    min(delay) FILTER (covers) AS p95_delay_days
FROM delays
GROUP BY ALL
