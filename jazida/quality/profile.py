"""Column profiling with fixed-size sketches, in a single scan and without shuffling the values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    isnull,
    lit,
    sort_array,
    transform,
    when,
)

from jazida.functions.sketches import distinct_sketch
from jazida.operators.frames import explode_structs, make_struct
from jazida.sources.raw import read_table

# A sketch that tracks this many items overcounts by less than 0.2% of the rows. A 4.5% threshold
# therefore includes every value with a frequency of at least 5% and none below 4%.
_TRACKED_ITEMS = 2_000
FREQUENT_ITEM_FRACTION = 0.045

# At most 22 values can reach the threshold; null may take one more slot.
_TOP_ITEMS = 25


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: exact row and null counts, estimated cardinality, frequent values."""

    def build_profile(name: str) -> Column:
        top_k_args = lit(_TOP_ITEMS), lit(_TRACKED_ITEMS)
        return make_struct(
            column_name=name,
            row_count=count("*"),
            null_count=count_if(isnull(name)),
            distinct_values=hll_sketch_estimate(distinct_sketch(name)),
            top=call_function("approx_top_k", col(name), *top_k_args),
        )

    def keep_if_frequent(entry: Column) -> Column:
        return when(
            entry["count"] >= FREQUENT_ITEM_FRACTION * col("row_count"), entry["item"]
        )

    frequent_values = sort_array(array_compact(transform("top", keep_if_frequent)))
    profiles = df.agg(explode_structs(map(build_profile, columns)))
    return profiles.withColumn("frequent_values", frequent_values).drop("top")


def approx_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of raw orders: nulls, distinct counts and frequent values."""
    orders = read_table(spark, data_dir, "pedidos_vendas")
    return profile_columns(
        orders, [name for name, dtype in orders.dtypes if dtype == "string"]
    )
