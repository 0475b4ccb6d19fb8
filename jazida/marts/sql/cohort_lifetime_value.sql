-- Each monthly cohort's activity and cumulative revenue per customer.
WITH
    dated AS (SELECT *, min(data_pedido) OVER (PARTITION BY cliente_id) AS began FROM $purchases),
    aged AS (
        SELECT
            *,
            strftime(began, '%Y-%m') AS cohort,
            date_diff('month', began, data_pedido)::INT AS months_since
        FROM dated
    ),
    sizes AS (SELECT cohort, count(DISTINCT cliente_id) AS cohort_size FROM aged GROUP BY ALL)
SELECT
    cohort, months_since, cohort_size,
    count(DISTINCT cliente_id) AS active_customers,
    sum(valor_total)::DECIMAL(18, 2) AS receita_bruta,
    (sum(sum(valor_total)) OVER (PARTITION BY cohort ORDER BY months_since))::DOUBLE / cohort_size
        AS value_per_customer
FROM aged JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
