-- Payments per day and method, with the running balance.
WITH payments AS (
    SELECT
        timezone('UTC', event_ts)::DATE AS dia,
        coalesce(metodo_pagamento, 'DESCONHECIDO') AS metodo_pagamento, coalesce(valor, 0) AS valor,
        event_type = 'PAGAMENTO_FALHOU' AS failed, if(failed, NULL, status) AS outcome
    FROM $order_event_fields WHERE event_type LIKE 'PAGAMENTO%'
)
SELECT
    dia, metodo_pagamento, count(*) AS payments,
    sum(if(outcome = 'APROVADO', valor, 0))::DECIMAL(18, 2) AS entradas,
    sum(if(outcome = 'ESTORNADO', valor, 0))::DECIMAL(18, 2) AS estornos,
    sum(if(outcome = 'PENDENTE', valor, 0))::DECIMAL(18, 2) AS pendentes,
    sum(if(failed, valor, 0))::DECIMAL(18, 2) AS falhas,
    (entradas - estornos)::DECIMAL(18, 2) AS fluxo_liquido,
    (sum(fluxo_liquido) OVER (PARTITION BY metodo_pagamento ORDER BY dia))::DECIMAL(18, 2) AS saldo
FROM payments
GROUP BY dia, metodo_pagamento
