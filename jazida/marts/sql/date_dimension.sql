-- Every day between the first and the last order date.
WITH days AS (
    SELECT unnest(generate_series(min(data_pedido), max(data_pedido), INTERVAL 1 DAY))::DATE AS dia
    FROM pedidos_vendas
)
SELECT
    dia, strftime(dia, '%Y%m%d')::INT AS date_key, strftime(dia, '%Y-%m') AS ano_mes,
    year(dia)::INT AS ano, quarter(dia)::INT AS trimestre, week(dia)::INT AS iso_week,
    isodow(dia)::INT AS dia_semana, isodow(dia) >= 6 AS is_weekend, dia = last_day(dia) AS is_month_end
FROM days
