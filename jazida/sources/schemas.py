"""Explicit schemas for the raw input tables. Schema inference is never used."""

_ORDER_IMAGE = (
    "struct<cliente_id: string, data_pedido: date, valor_total: decimal(18,2), status: string,"
    " vendedor_id: string, canal_venda: string>"
)

RAW_SCHEMAS = {
    # Sales orders from hourly extracts; an order is re-extracted whenever it changes.
    "pedidos_vendas": (
        "pedido_id string, cliente_id string, data_pedido date, valor_total double,"
        " status string, vendedor_id string, canal_venda string, extraido_em timestamp"
    ),
    # Full snapshots of the customer master data.
    "clientes_cadastro": (
        "cliente_id string, nome string, cpf string, email string, data_cadastro date,"
        " data_extracao date"
    ),
    # CDC log of the order database, with before and after images of each change.
    "pedidos_cdc": (
        f"lsn bigint, op string, pedido_id string, antes {_ORDER_IMAGE}, depois {_ORDER_IMAGE},"
        " committed_at timestamp, received_at timestamp"
    ),
    # Product catalogue.
    "stg_dim_produto": (
        "sku_produto string, nome_produto string, categoria string, fabricante string,"
        " preco_unitario double"
    ),
    # Manually maintained price list.
    "dim_produto": (
        "id bigint, produto_id string, descricao string, categoria string,"
        " preco_atual decimal(10,2)"
    ),
    # Message log of the event queue.
    "fila_mensagens": (
        "topic string, partition_id bigint, msg_offset bigint, msg_key string, msg_value string,"
        " msg_ts timestamp, headers string"
    ),
    # Consumer group offset commits.
    "commits_consumidor": (
        "group_id string, topic string, partition_id bigint, committed_offset bigint,"
        " committed_at timestamp"
    ),
    # Results of past build and test runs.
    "resultados_testes": (
        "run_id bigint, unique_id string, status string, message string, execution_time double,"
        " run_at timestamp"
    ),
    # Alert rules, in manifest order.
    "regras_alerta": (
        "posicao bigint, alert_name string, test_name string, severity string, janela string,"
        " reason string, sources array<string>, warn_hours double, error_hours double"
    ),
    # Inventory of the stored data files.
    "arquivos_lake": (
        "caminho string, camada string, tabela string, size_bytes bigint, modified_at timestamp,"
        " replaced_at timestamp, colunas array<struct<nome: string, tipo: string>>"
    ),
    # Data subject (privacy) requests from customers.
    "solicitacoes_titular": (
        "solicitacao_id bigint, cliente_id string, tipo string, recebida_em date,"
        " concluida_em date"
    ),
    # Warehouse access log.
    "historico_acessos": (
        "query_id bigint, executed_at timestamp, usuario string, papel string,"
        " objetos_lidos array<string>, objeto_escrito string, bytes_lidos bigint"
    ),
    # New field values submitted with customer correction requests.
    "correcoes_titular": (
        "correcao_id bigint, solicitacao_id bigint, campo string, valor_novo string"
    ),
    # Invoice line items, limited to the columns used by finance and purchasing.
    "lineitem": (
        "l_partkey bigint, l_suppkey bigint, l_quantity double, l_extendedprice double,"
        " l_discount double, l_tax double, l_returnflag string, l_shipdate timestamp_ntz"
    ),
    # Suppliers.
    "supplier": "s_suppkey bigint, s_name string",
}
