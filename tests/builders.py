"""Builders for raw test rows and files. All people, tax numbers and addresses are fictitious."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jazida.clock import RUN_DATE
from jazida.sources.schemas import RAW_SCHEMAS


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str | None) -> date | None:
    """Parse an ISO 8601 date, returning None for null or empty input."""
    return date.fromisoformat(text) if text else None


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate(
    spark: SparkSession, expression: Column, sql_type: str, values: Iterable
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def write_raw_file(data_dir: str | Path, table_name: str, table: pa.Table) -> Path:
    """Append an Arrow table to a raw table as one Parquet file."""
    table_dir = Path(data_dir, table_name)
    table_dir.mkdir(exist_ok=True)
    file = table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, file)
    return file


def write_table(data_dir: str | Path, table_name: str, rows: Iterable[dict]) -> Path:
    """Append rows to a raw table as one Parquet file. Missing columns are written as null."""
    schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table_name]))
    return write_raw_file(
        data_dir, table_name, pa.Table.from_pylist(list(rows), schema)
    )


def make_order(
    pedido_id: str, order_date: str | None, extracted_at: str | None = None, **overrides
) -> dict:
    """Build a raw order row. Defaults to a paid order of 100, extracted on its order date."""
    return {
        "pedido_id": pedido_id,
        "cliente_id": "C1",
        "data_pedido": day(order_date),
        "valor_total": 100.0,
        "status": "PAGO",
        "vendedor_id": "V1",
        "canal_venda": "LOJA",
        "extraido_em": utc_timestamp(extracted_at or order_date),
    } | overrides


def make_customer(
    cliente_id: str, extract_date: str = "2026-09-05", **overrides
) -> dict:
    """Build a raw customer extract row."""
    return {
        "cliente_id": cliente_id,
        "nome": f"Pessoa {cliente_id}",
        "cpf": "52998224725",
        "email": f"{cliente_id}@example.com",
        "data_cadastro": day("2025-01-01"),
        "data_extracao": day(extract_date),
    } | overrides


def write_privacy_requests(
    data_dir: str, *requests: tuple[str | None, str], first_number: int = 0
) -> None:
    """Write privacy requests, given as (customer ID, request type) pairs, to their raw table."""
    rows = (
        {
            "solicitacao_id": request_id,
            "cliente_id": customer_id,
            "tipo": request_type,
            "recebida_em": RUN_DATE,
        }
        for request_id, (customer_id, request_type) in enumerate(requests, first_number)
    )
    write_table(data_dir, "solicitacoes_titular", rows)


def make_event(event_id: str, event_type: str, event_ts: str, **payload) -> str:
    """Build a JSON-serialized event."""
    envelope = {"event_id": event_id, "event_type": event_type, "event_ts": event_ts}
    return json.dumps(envelope | {"payload": payload})


def make_message(
    offset: int, value: str | None, topic: str = "pedidos", **overrides
) -> dict:
    """Build a message log row."""
    return {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": offset,
        "msg_value": value,
        "msg_ts": utc_timestamp("2026-09-05T12:00"),
    } | overrides
