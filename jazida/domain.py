"""Retail domain constants shared by all layers."""

# Order statuses: open, paid, invoiced, cancelled, returned.
ORDER_STATUSES = ("ABERTO", "PAGO", "FATURADO", "CANCELADO", "DEVOLVIDO")
SALE_STATUSES = ("PAGO", "FATURADO")
CANCELLED = "CANCELADO"
RETURNED = "DEVOLVIDO"
REVENUE_STATUSES = (*SALE_STATUSES, CANCELLED, RETURNED)

# Silver-layer placeholders for a missing seller, and for a missing channel or category.
NO_SELLER = "UNASSIGNED"
UNKNOWN = "DESCONHECIDO"

# An order is incomplete if any of these is missing.
REQUIRED_ORDER_COLUMNS = ("cliente_id", "data_pedido", "valor_total", "status")

# Minimum and maximum plausible order amount, in BRL.
AMOUNT_RANGE = (0, 10_000_000)

ORDER_CREATED = "PEDIDO_CRIADO"
ORDER_UPDATED = "PEDIDO_ATUALIZADO"
ORDER_CANCELLED = "PEDIDO_CANCELADO"
PAYMENT_RECEIVED = "PAGAMENTO_RECEBIDO"
PAYMENT_FAILED = "PAGAMENTO_FALHOU"
PRODUCT_CREATED = "PRODUTO_CRIADO"
PRODUCT_UPDATED = "PRODUTO_ATUALIZADO"
PRODUCT_DEACTIVATED = "PRODUTO_DESATIVADO"
STOCK_UPDATED = "ESTOQUE_ATUALIZADO"

# Payment statuses.
APPROVED = "APROVADO"
REFUNDED = "ESTORNADO"
PENDING = "PENDENTE"

# Allowed event types per topic.
EVENT_TYPES = {
    "pedidos": (
        ORDER_CREATED,
        ORDER_UPDATED,
        ORDER_CANCELLED,
        PAYMENT_RECEIVED,
        PAYMENT_FAILED,
    ),
    "clientes": ("CLIENTE_CRIADO", "CLIENTE_ATUALIZADO", "CLIENTE_DESATIVADO"),
    "produtos": (PRODUCT_CREATED, PRODUCT_UPDATED, PRODUCT_DEACTIVATED, STOCK_UPDATED),
}
TOPICS = tuple(EVENT_TYPES)

# Consumer group that ingests the topics into bronze.
INGESTION_GROUP = "bronze-ingestion"

# Privacy request types: those fulfilled by an export, and those that modify stored data.
EXPORT_REQUESTS = ("ACESSO", "PORTABILIDADE")
CORRECTION = "CORRECAO"
ANONYMIZATION = "ANONIMIZACAO"
ERASURE = "ELIMINACAO"
CONSENT_WITHDRAWN = "REVOGACAO"

# Retention in days for superseded table versions, by layer.
TIME_TRAVEL_DAYS = {"bronze": 1, "silver": 7, "gold": 90}
