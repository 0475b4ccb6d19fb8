"""Event payload profiling to detect new fields and type changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from jazida.functions.json_values import variant_to_map, json_type
from jazida.streaming.events import parse_messages, read_messages
from jazida.streaming.landing import UNKNOWN_TYPE


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times by topic, event type, field and JSON type."""
    events = parse_messages(messages, ["event_type", "payload"])
    fields = events.select(
        "topic",
        coalesce("event_type", lit(UNKNOWN_TYPE)).alias("event_type"),
        "msg_ts",
        explode(variant_to_map(col("payload"))).alias("field", "value"),
    )
    value_type = json_type(col("value")).alias("json_type")
    return fields.groupBy("topic", "event_type", "field", value_type).agg(
        count("*").alias("messages"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of event payloads over time."""
    return profile_payload_fields(read_messages(spark, data_dir))
