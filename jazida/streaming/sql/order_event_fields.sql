-- Order and payment events with typed columns.
SELECT
    event_id, event_type, event_ts, pedido_id, cliente_id, sku_produto, quantidade, valor_total,
    status, status_anterior, status_novo, valor, metodo_pagamento
FROM $typed_events
WHERE topic = 'pedidos' AND event_type IN (
    'PEDIDO_CRIADO', 'PEDIDO_ATUALIZADO', 'PEDIDO_CANCELADO', 'PAGAMENTO_RECEBIDO', 'PAGAMENTO_FALHOU'
)
