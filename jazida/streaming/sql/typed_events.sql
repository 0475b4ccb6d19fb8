-- Each well-formed event once, with its payload fields; a wrongly typed one is null.
WITH events AS (
    SELECT DISTINCT topic, event_id, event_type, event_ts, payload AS p
    FROM $parsed_messages
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND payload IS NOT NULL
)
SELECT
    topic, event_id, event_type, event_ts,
    if(json_type(p, 'pedido_id') LIKE '%BIGINT', p ->> 'pedido_id', NULL)::BIGINT AS pedido_id,
    if(json_type(p, 'cliente_id') LIKE '%BIGINT', p ->> 'cliente_id', NULL)::BIGINT AS cliente_id,
    if(json_type(p, 'produto_id') LIKE '%BIGINT', p ->> 'produto_id', NULL)::BIGINT AS produto_id,
    if(json_type(p, 'quantidade') LIKE '%BIGINT', p ->> 'quantidade', NULL)::BIGINT AS quantidade,
    if(json_type(p, 'quantidade_nova') LIKE '%BIGINT', p ->> 'quantidade_nova', NULL)::BIGINT
        AS quantidade_nova,
    if(json_type(p, 'quantidade_anterior') LIKE '%BIGINT', p ->> 'quantidade_anterior', NULL)::BIGINT
        AS quantidade_anterior,
    try_cast(json_extract(p, 'valor_total') || '' AS DECIMAL(18, 2)) AS valor_total,
    try_cast(json_extract(p, 'valor') || '' AS DECIMAL(18, 2)) AS valor,
    try_cast(json_extract(p, 'preco_unitario') || '' AS DECIMAL(18, 2)) AS preco_unitario,
    if(json_type(p, 'sku_produto') = 'VARCHAR', p ->> 'sku_produto', NULL) AS sku_produto,
    if(json_type(p, 'nome_produto') = 'VARCHAR', p ->> 'nome_produto', NULL) AS nome_produto,
    if(json_type(p, 'categoria') = 'VARCHAR', p ->> 'categoria', NULL) AS categoria,
    if(json_type(p, 'fabricante') = 'VARCHAR', p ->> 'fabricante', NULL) AS fabricante,
    if(json_type(p, 'status') = 'VARCHAR', p ->> 'status', NULL) AS status,
    if(json_type(p, 'status_anterior') = 'VARCHAR', p ->> 'status_anterior', NULL) AS status_anterior,
    if(json_type(p, 'status_novo') = 'VARCHAR', p ->> 'status_novo', NULL) AS status_novo,
    if(json_type(p, 'metodo_pagamento') = 'VARCHAR', p ->> 'metodo_pagamento', NULL)
        AS metodo_pagamento,
    if(json_type(p, 'nome') = 'VARCHAR', p ->> 'nome', NULL) AS nome,
    if(json_type(p, 'email') = 'VARCHAR', p ->> 'email', NULL) AS email,
    if(json_type(p, 'cpf') = 'VARCHAR', p ->> 'cpf', NULL) AS cpf,
    if(json_type(p, 'ativo') = 'BOOLEAN', p ->> 'ativo', NULL)::BOOLEAN AS ativo,
    if(json_type(p, 'campos_alterados') = 'ARRAY', json_extract(p, 'campos_alterados'), NULL)::VARCHAR[]
        AS campos_alterados
FROM events
