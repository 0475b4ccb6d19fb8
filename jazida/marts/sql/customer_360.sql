-- One profile per registered customer.
WITH
    bought AS (
        SELECT
            cliente_id, count(*) AS orders, sum(valor_total) AS spend,
            min(data_pedido) AS first_purchase, max(data_pedido) AS last_purchase
        FROM $purchases
        GROUP BY ALL
    ),
    favourites AS (
        SELECT cliente_id, canal_venda AS main_channel
        FROM $purchases
        GROUP BY cliente_id, canal_venda
        QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY count(*) DESC, canal_venda) = 1
    ),
    sent_back AS (
        SELECT cliente_id, count(*) AS returned FROM $current_orders WHERE status = 'DEVOLVIDO' GROUP BY ALL
    ),
    withdrawals AS (SELECT DISTINCT cliente_id, tipo FROM solicitacoes_titular WHERE tipo = 'REVOGACAO')
SELECT DISTINCT
    cliente_id, nome, data_cadastro,
    coalesce(orders, 0) AS purchases, coalesce(spend, 0)::DECIMAL(18, 2) AS receita_bruta,
    first_purchase, last_purchase, main_channel,
    coalesce(returned, 0) AS returned_orders, tipo IS NOT NULL AS consent_revoked
FROM $customer_register
LEFT JOIN bought USING (cliente_id)
LEFT JOIN favourites USING (cliente_id)
LEFT JOIN sent_back USING (cliente_id)
LEFT JOIN withdrawals USING (cliente_id)
