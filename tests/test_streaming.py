"""Test that streaming results are correct regardless of batching, arrival order and restarts."""

import gzip
import json
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import format_string

from jazida.definitions import render_definition_sql
from jazida.errors import JazidaError
from jazida.jobs import JOBS
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.raw import read_table
from jazida.streaming import (
    current_state,
    incremental,
    landing,
    live_totals,
    payments,
    topic_log,
)
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.offsets import topic_poll, topic_retention_cleanup
from jazida.streaming.order_events import (
    ORDER_MILESTONES,
    QUARANTINED_ORDERS,
    landing_to_silver_orders,
    order_event_fields,
)
from jazida.streaming.topic_log import (
    NEXT_OFFSETS,
    RETAINED_MESSAGES,
    partition_for,
    publish,
    read_topics,
    topic_publish,
)
from tests.builders import (
    utc_timestamp,
    day,
    write_raw_file,
    make_event,
    make_df,
    make_message,
    make_order,
    write_table,
)
from tests.compare import assert_matches_sql, collect_sorted, run_sql

NOON = "2026-09-05T12:00:00Z"


def write_table_in_parts(
    source_dir: str, target_dir: str, table_name: str, parts: int = 3
) -> None:
    """Split an edge-case table into files not ordered by time, and copy the lookup tables."""
    table = pq.read_table(Path(source_dir, table_name))
    for part in range(parts):
        write_raw_file(target_dir, table_name, table[part::parts])
    for lookup_name in ("stg_dim_produto", "commits_consumidor"):
        copytree(Path(source_dir, lookup_name), Path(target_dir, lookup_name))


def landing_folder(lake, spec=landing.LANDED_EVENTS) -> str:
    return lake.folder(landing.get_group_spec(spec, DEFAULT_CONSUMER.group_id))


@pytest.mark.parametrize(
    ("name", "source", "target"),
    [
        ("stream_cdc_apply", "pedidos_cdc", current_state.ORDER_REPLICA),
        ("stream_customer_upsert", "fila_mensagens", current_state.CUSTOMER_STATE),
        ("stream_product_state", "fila_mensagens", current_state.PRODUCT_STATE),
        ("stream_orders_autoingest", "pedidos_vendas", live_totals.CHANNEL_REVENUE),
        ("stream_hourly_category_sales", "fila_mensagens", live_totals.HOURLY_SALES),
        ("stream_payment_matching", "fila_mensagens", payments.PAYMENT_MATCHES),
    ],
)
def test_streams_recover_from_mid_batch_crash(
    spark, odd_dir, inbox, lake, crash_before_publishing, name, source, target
):
    def run_job():
        return JOBS[name](
            spark, inbox, output_dir=lake.root, consumer=Consumer(batch_size=1)
        )

    write_table_in_parts(odd_dir, inbox, source)
    crash_before_publishing(lake.folder(target), 2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_job()
    assert_matches_sql(run_job(), odd_dir, render_definition_sql(name))


@pytest.mark.parametrize(
    ("name", "spec"),
    [
        ("stream_bronze_landing", landing.LANDED_EVENTS),
        ("stream_event_validation", landing.VALIDATED_EVENTS),
    ],
)
def test_landing_is_idempotent_on_batch_replay(spark, odd_dir, inbox, lake, name, spec):
    def run_job():
        return JOBS[name](
            spark, inbox, output_dir=lake.root, consumer=Consumer(batch_size=1)
        )

    write_table_in_parts(odd_dir, inbox, "fila_mensagens")
    run_job()
    for commit_file in Path(
        lake.checkpoint(DEFAULT_CONSUMER.group_id, spec), "commits"
    ).glob("*2*"):
        commit_file.unlink()
    assert_matches_sql(run_job(), odd_dir, render_definition_sql(name))

    def collect_raw_values(messages_df):
        return collect_sorted(
            messages_df.filter("topic != 'outro'").select(
                "topic", "msg_value", "msg_ts"
            )
        )

    all_zones_df = landing.read_landing(spark, landing_folder(lake, spec), zone=None)
    assert collect_raw_values(all_zones_df) == collect_raw_values(
        read_table(spark, odd_dir, "fila_mensagens")
    )


def test_landing_layout_and_quarantine(spark, inbox, lake):
    late_event = make_event(
        "e1", "PEDIDO_CRIADO", "2026-09-01T22:30:00-03:00", pedido_id=1, status="PAGO"
    )
    # The truncated JSON in the second message is synthetic test data.
    write_table(
        inbox, "fila_mensagens", [make_message(0, late_event), make_message(1, "{")]
    )
    landing.stream_bronze_landing(spark, inbox, output_dir=lake.root)
    landing_dir = landing_folder(lake)
    partition_dir = Path(
        landing_dir, "zone=accepted", "event_date=2026-09-02", "event_hour=1"
    )
    assert list(partition_dir.glob("*.snappy.parquet"))
    assert (
        landing.read_landing(spark, landing_dir).first().payload
        == '{"pedido_id":1,"status":"PAGO"}'
    )
    assert (
        landing.read_landing(spark, landing_dir, landing.QUARANTINE).first().msg_value
        == "{"
    )
    assert (
        landing_to_silver_orders(spark, lake.root, landing_dir=landing_dir)
        .first()
        .pedido_id
        == "1"
    )


def test_consumer_groups_track_progress_and_topics_independently(spark, inbox, lake):
    def ingest_and_count(**options):
        return landing.stream_bronze_landing(
            spark, inbox, output_dir=lake.root, **options
        ).count()

    event = make_event("e1", "x", NOON)
    write_table(
        inbox,
        "fila_mensagens",
        [make_message(0, event), make_message(0, event, "clientes")],
    )
    assert ingest_and_count(topics=("clientes",)) == 1
    with pytest.raises(JazidaError, match="use a new group"):
        ingest_and_count()
    assert ingest_and_count(consumer=Consumer("second")) == 2


def test_shutdown_flushes_pending_messages(spark, inbox, lake):
    consumer = Consumer(follow=True, batch_timeout=86_400)
    first_commit = Path(
        lake.checkpoint(consumer.group_id, landing.LANDED_EVENTS), "commits", "0"
    )
    write_table(inbox, "fila_mensagens", [make_message(0, make_event("e1", "x", NOON))])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            landing.stream_bronze_landing,
            spark,
            inbox,
            output_dir=lake.root,
            consumer=consumer,
        )
        while not (first_commit.exists() or future.done()):
            time.sleep(0.1)
        write_table(
            inbox, "fila_mensagens", [make_message(1, make_event("e2", "x", NOON))]
        )
        consumer.shutdown.set()
    assert collect_sorted(future.result().select("event_id")) == [("e1",), ("e2",)]


def test_stream_without_input_files_returns_empty_table(spark, inbox):
    Path(inbox, "fila_mensagens").mkdir()
    assert current_state.stream_product_state(spark, inbox).isEmpty()
    assert landing.stream_bronze_landing(spark, inbox).isEmpty()


def test_resumed_consumer_group_ingests_backlog_exactly_once(
    spark, odd_dir, inbox, lake, crash_before_publishing
):
    def run_job():
        consumer = Consumer(batch_size=1)
        return landing.resume_from_commits(
            spark, inbox, output_dir=lake.root, consumer=consumer
        )

    write_table_in_parts(odd_dir, inbox, "fila_mensagens")
    crash_before_publishing(landing_folder(lake, landing.PROGRESS), 2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_job()
    progress_df = run_job().filter("messages_landed > 0").drop("start_offset")

    backlog_sql = f"""
        SELECT topic, partition_id, msg_offset
        FROM fila_mensagens
        LEFT JOIN (FROM ({render_definition_sql("consumer_lag")}) WHERE group_id = '{DEFAULT_CONSUMER.group_id}')
            USING (topic, partition_id)
        WHERE msg_offset >= coalesce(committed_offset, 0)
        ORDER BY ALL
    """
    landed_df = lake.table(
        landing.get_group_spec(landing.BACKLOG, DEFAULT_CONSUMER.group_id)
    ).read()
    assert collect_sorted(
        landed_df.select("topic", "partition_id", "msg_offset")
    ) == run_sql(odd_dir, backlog_sql)
    progress_sql = f"SELECT topic, partition_id, count(*), max(msg_offset) + 1 FROM ({backlog_sql}) GROUP BY ALL"
    assert collect_sorted(progress_df) == sorted(run_sql(odd_dir, progress_sql))


@pytest.mark.parametrize(
    ("name", "spec", "topic", "kind"),
    [
        (
            "stream_customer_upsert",
            current_state.CUSTOMER_STATE,
            "clientes",
            "CLIENTE_CRIADO",
        ),
        (
            "stream_product_state",
            current_state.PRODUCT_STATE,
            "produtos",
            "PRODUTO_CRIADO",
        ),
        ("landing_to_silver_orders", ORDER_MILESTONES, "pedidos", "PEDIDO_CRIADO"),
    ],
)
def test_state_is_written_only_for_updated_keys(
    spark, inbox, lake, name, spec, topic, kind
):
    for batch_id, keys in enumerate([range(2_000), range(0, 2_000, 100)]):
        payloads = ({f"{topic[:-1]}_id": key, "status": "PAGO"} for key in keys)
        events = (
            make_event(f"e{batch_id}-{n}", kind, NOON, **fields)
            for n, fields in enumerate(payloads)
        )
        write_table(
            inbox, "fila_mensagens", (make_message(0, event, topic) for event in events)
        )
        assert JOBS[name](spark, inbox, output_dir=lake.root).count() == 2_000
    assert lake.table(spec).changes(1, 2).count() == 20


def test_state_table_is_compacted_after_doubling_in_size(
    spark, odd_dir, inbox, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "TIDY_EVERY", 2)
    write_table_in_parts(odd_dir, inbox, "pedidos_cdc", parts=4)
    options = {"output_dir": lake.root, "consumer": Consumer(batch_size=1)}
    replica_df = current_state.stream_cdc_apply(spark, inbox, **options)
    assert_matches_sql(replica_df, odd_dir, render_definition_sql("stream_cdc_apply"))
    compacted_df = lake.table(current_state.ORDER_REPLICA).read(3)
    assert compacted_df.count() == compacted_df.select("pedido_id").distinct().count()


def test_follow_mode_drains_backlog_without_waiting_for_timeout(spark, inbox, lake):
    consumer = Consumer(follow=True, batch_size=1, batch_timeout=86_400)
    for offset in range(3):
        write_table(
            inbox,
            "fila_mensagens",
            [make_message(offset, make_event(f"e{offset}", "x", NOON))],
        )
    last_commit = Path(
        lake.checkpoint(consumer.group_id, landing.LANDED_EVENTS), "commits", "2"
    )
    with ThreadPoolExecutor(1) as pool:
        options = {"output_dir": lake.root, "consumer": consumer}
        pool.submit(landing.stream_bronze_landing, spark, inbox, **options)
        caught_up = any(time.sleep(0.1) or last_commit.exists() for _ in range(600))
        consumer.shutdown.set()
    assert caught_up


def test_new_order_version_retracts_previous_revenue(spark, inbox, lake):
    def ingest_and_get_revenue(order):
        write_table(inbox, "pedidos_vendas", [order])
        revenue_df = live_totals.stream_orders_autoingest(
            spark, inbox, output_dir=lake.root
        )
        return collect_sorted(revenue_df.select("ano_mes", "receita_liquida"))

    assert ingest_and_get_revenue(make_order("A", "2026-08-31")) == [("2026-08", 100)]
    assert ingest_and_get_revenue(
        make_order("A", "2026-09-01", status="CANCELADO")
    ) == [("2026-09", -100)]


def test_order_updated_to_invalid_status_is_quarantined(spark, inbox, lake):
    def ingest_and_count(*offset_event_pairs):
        write_table(
            inbox,
            "fila_mensagens",
            [make_message(*pair) for pair in offset_event_pairs],
        )
        return landing_to_silver_orders(spark, inbox, output_dir=lake.root).count()

    assert (
        ingest_and_count(
            (0, make_event("e1", "PEDIDO_CRIADO", NOON, pedido_id=1, status="PAGO"))
        )
        == 1
    )
    invalid_update = make_event(
        "e2", "PEDIDO_ATUALIZADO", NOON, pedido_id=1, status_novo="EXTRAVIADO"
    )
    assert (
        ingest_and_count(
            (1, invalid_update),
            (2, make_event("e3", "PEDIDO_CANCELADO", NOON, pedido_id=2)),
        )
        == 0
    )
    quarantined_df = lake.table(QUARANTINED_ORDERS).read().select("pedido_id", "reason")
    assert collect_sorted(quarantined_df) == [
        ("1", "unusable_status"),
        ("2", "no_creation"),
    ]


def test_typed_order_events_are_registered_as_view(spark, odd_dir):
    events_df = order_event_fields(spark, odd_dir)
    assert spark.table("stg_vendas__eventos").sameSemantics(events_df)


@pytest.mark.usefixtures("as_if_large", "far_from_utc")
def test_published_offsets_are_consecutive_across_batches(spark, odd_dir, lake):
    log_df = topic_publish(spark, odd_dir, output_dir=lake.root)
    expected_sql = "SELECT DISTINCT pedido_id, extraido_em, cliente_id AS msg_key FROM pedidos_vendas"
    assert_matches_sql(log_df.drop("partition_id", "msg_offset"), odd_dir, expected_sql)

    rows = collect_sorted(
        log_df.select(
            "partition_id", "extraido_em", "pedido_id", "msg_offset", "msg_key"
        )
    )
    for _, partition_rows in groupby(rows, key=lambda row: row[0]):
        offsets = [row[3] for row in partition_rows]
        assert offsets == list(range(len(offsets)))
    key_partitions = {(row[4], row[0]) for row in rows}
    assert (
        len(key_partitions) == len(dict(key_partitions)) and (None, 0) in key_partitions
    )

    file = next(
        Path(lake.root, "topics", "pedidos_vendas", "partition_id=3").glob("*.json")
    )
    first_message = json.loads(file.read_text().splitlines()[0])
    assert list(first_message) == [
        "key",
        "value",
        "partition",
        "offset",
        "timestamp",
        "headers",
    ]


def test_large_batch_is_compressed_and_read_with_uncompressed_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(topic_log, "MAX_PLAIN_MESSAGES", 400)
    events_df = spark.range(1_000).selectExpr(
        "id",
        "'CLIENTE_CRIADO' AS event_type",
        f"'{NOON}' AS event_ts",
        "struct(id) AS payload",
    )
    for batch_df in (events_df.filter("id < 1"), events_df.filter("id >= 1")):
        publish(lake, "clientes", batch_df, "id", ["id"], partitions=1)
    partition_dir = Path(lake.root, "topics", "clientes", "partition_id=0")
    compressed = [file.read_bytes() for file in partition_dir.glob("*.json.gz")]
    decompressed = list(map(gzip.decompress, compressed))
    assert sorted(len(content.splitlines()) for content in decompressed) == [
        199,
        400,
        400,
    ]
    assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))
    log_df = read_topics(spark, lake.root, "struct<id: bigint>").select(
        "msg_offset", "msg_value.id"
    )
    assert collect_sorted(log_df) == [(offset, offset) for offset in range(1_000)]
    assert landing.stream_bronze_landing(spark, lake.root).count() == 1_000


def test_keys_are_evenly_distributed_across_partitions(spark):
    partition = partition_for(format_string("C%09d", "id"), 4)
    sizes = dict(spark.range(1_000).groupBy(partition).count().collect())
    assert sorted(sizes) == [0, 1, 2, 3] and all(
        150 <= size <= 350 for size in sizes.values()
    )


def test_published_events_can_be_consumed(spark, lake):
    schema = "event_id string, event_type string, event_ts string, payload struct<produto_id: int>"
    for index, event_type in enumerate(["PRODUTO_CRIADO", "PRODUTO_DESATIVADO"]):
        events_df = make_df(
            spark, schema, [(f"e{index}", event_type, NOON, {"produto_id": 7})]
        )
        publish(
            lake, "produtos", events_df, "event_ts", ["event_id"], headers={"v": "1"}
        )
        state_df = current_state.stream_product_state(
            spark, lake.root, output_dir=lake.root
        )
        assert collect_sorted(state_df.select("produto_id", "ativo")) == [
            (7, index == 0)
        ]
    log_df = read_topics(spark, lake.root).select("topic", "msg_offset", "headers")
    assert collect_sorted(log_df) == [
        ("produtos", 0, '{"v":"1"}'),
        ("produtos", 1, '{"v":"1"}'),
    ]


def test_topic_from_external_producer_supports_ingest_and_append(spark, inbox):
    partition_dir = Path(inbox, "topics", "clientes", "partition_2")
    partition_dir.mkdir(parents=True)
    for offset in range(2):
        event = json.loads(make_event(f"e{offset}", "CLIENTE_CRIADO", NOON))
        message = {
            "key": None,
            "value": event,
            "partition": 2,
            "offset": offset,
            "headers": {},
        }
        (partition_dir / f"{offset}.json").write_text(
            json.dumps(message | {"timestamp": NOON[:-1]})
        )
    landed_df = landing.stream_bronze_landing(spark, inbox).select(
        "topic", "_partition", "_event_id"
    )
    assert collect_sorted(landed_df) == [
        ("clientes", 2, "msg_0"),
        ("clientes", 2, "msg_1"),
    ]

    publish(Lakehouse(spark, inbox), "clientes", spark.range(40), "id", ["id"])
    offsets = collect_sorted(
        read_topics(spark, inbox).filter("partition_id = 2").select("msg_offset")
    )
    assert len(offsets) > 2 and offsets == [(offset,) for offset in range(len(offsets))]


def test_incremental_publish_skips_earlier_extracts(spark, inbox, lake):
    for day_of_month in ("01", "02"):
        write_table(
            inbox,
            "pedidos_vendas",
            [make_order(day_of_month, f"2026-09-{day_of_month}")],
        )
        since = day(f"2026-09-{day_of_month}")
        log_df = topic_publish(
            spark, inbox, output_dir=lake.root, extracted_since=since
        )
    assert collect_sorted(log_df.select("pedido_id", "msg_offset")) == [
        ("01", 0),
        ("02", 1),
    ]


def test_publishing_empty_input_returns_empty_log(spark, empty_dir):
    assert topic_publish(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("limit", [1, 25])
def test_poll_fills_batch_across_offset_gaps(spark, odd_dir, limit):
    expected_sql = (
        f"FROM ({render_definition_sql('topic_poll')}) WHERE batch_position <= {limit}"
    )
    assert_matches_sql(topic_poll(spark, odd_dir, limit=limit), odd_dir, expected_sql)


def test_poll_pushes_down_offset_filters(spark, inbox, capsys):
    write_table(
        inbox,
        "fila_mensagens",
        (make_message(offset, "{}") for offset in range(0, 90_000, 9)),
    )
    commit = {
        "group_id": "g",
        "committed_offset": 50_000,
        "committed_at": utc_timestamp("2026-09-05"),
    }
    write_table(inbox, "commits_consumidor", [make_message(0, None) | commit])
    polled_df = topic_poll(spark, inbox, limit=1)
    polled_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(msg_offset,50004)" in plan
    assert "LessThanOrEqual(msg_offset,53244)" in plan
    assert polled_df.first().msg_offset == 50_004


def test_expired_messages_are_removed_once_and_not_consumed(spark, inbox, lake):
    def run_cleanup():
        return collect_sorted(
            topic_retention_cleanup(spark, inbox, output_dir=lake.root).drop("topic")
        )

    event = make_event("e1", "x", NOON)
    expired_message = make_message(0, event, msg_ts=utc_timestamp("2026-09-04"))
    write_table(inbox, "fila_mensagens", [expired_message, make_message(1, event)])
    commit = {
        "group_id": "g",
        "committed_offset": 0,
        "committed_at": utc_timestamp("2026-09-05"),
    }
    write_table(inbox, "commits_consumidor", [expired_message | commit])
    assert (run_cleanup(), run_cleanup()) == (
        [(0, 1, 1, 1, 2, 1)],
        [(0, 0, 1, 1, 2, 0)],
    )
    assert collect_sorted(
        topic_poll(spark, inbox, output_dir=lake.root).select("msg_offset")
    ) == [(1,)]
    assert (
        landing.stream_bronze_landing(spark, inbox, output_dir=lake.root).count() == 1
    )


def test_offsets_do_not_reset_after_retention_empties_partition(spark, inbox, lake):
    expired_message = make_message(
        41, "{}", msg_ts=utc_timestamp("2026-09-05T09:59:59")
    )
    retained_message = make_message(
        7, "{}", partition_id=1, msg_ts=utc_timestamp("2026-09-05T10:00")
    )
    write_table(inbox, "fila_mensagens", [expired_message, retained_message])
    write_table(inbox, "commits_consumidor", [])
    topic_retention_cleanup(spark, inbox, output_dir=lake.root, retention_hours=14)
    assert collect_sorted(
        lake.table(RETAINED_MESSAGES).read().select("msg_offset")
    ) == [(7,)]

    publish(
        lake, "pedidos", make_df(spark, "key string, n int", [(None, 1)]), "key", ["n"]
    )
    assert read_topics(spark, lake.root).first().msg_offset == 42
    assert collect_sorted(lake.table(NEXT_OFFSETS).read()) == [
        ("pedidos", 0, 43),
        ("pedidos", 1, 8),
    ]
