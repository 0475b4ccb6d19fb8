"""Slowly changing dimension (SCD) Type 2 history from full extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lag, lead, lit, struct, when


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    extract_dates: Sequence[date],
) -> DataFrame:
    """Build SCD Type 2 versions of each key from successive full extracts.

    ``snapshots`` has the key, the ``tracked_columns``, ``seen_on`` (one of ``extract_dates``) and
    ``valid_from``, the earliest known effective date of those values. A version is closed by the
    first extract in which its values change or its key is missing; ``valid_to`` is null until then.

    All extracts are processed in a single pass. Rows are deduplicated first, so each key's window
    holds at most one row per extract.
    """
    dates = lit(sorted(extract_dates)).cast("array<date>")
    next_extract_date = get(dates, array_position(dates, col("seen_on")).cast("int"))
    values = struct(*tracked_columns)
    window = Window.partitionBy(key).orderBy("seen_on")
    is_contiguous = lag("valid_to").over(window).eqNullSafe(col("seen_on"))
    is_unchanged = lag(values).over(window).eqNullSafe(values)
    version_start = F.max(when(col("opens"), col("valid_from"))).over(window)
    return (
        snapshots.distinct()
        .withColumn("valid_to", next_extract_date)
        .withColumn("opens", ~(is_contiguous & is_unchanged))
        .withColumns(
            {
                "valid_from": version_start,
                "is_last": lead("opens", 1, True).over(window),
            }
        )
        .filter("is_last")
        .select(key, *tracked_columns, "valid_from", "valid_to")
    )
