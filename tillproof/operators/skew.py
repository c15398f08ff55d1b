"""Join and repartitioning helpers for data skewed by hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with fewer rows than this adds only a few megabytes to its task.
_HOT_ROWS = 50_000
_MOST_LISTED = 1000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to a lookup table, tolerating skewed join keys.

    Lookup tables grow with the retail chain, so there is no broadcast hint: Spark broadcasts one only while it is
    under the size threshold. Above that, adaptive query execution splits skewed partitions, but only if
    both sides come directly from a shuffle and no downstream step relies on the join's partitioning. Adding
    the key's hash to the join keys ensures both, even next to an aggregation on the same key.
    """
    key_hash = F.hash(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is compute-heavy relative to its input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Estimate from a sample which keys have at least ``size`` rows. Use for choosing a plan, not for results."""
    min_count = min(size, 20)
    return (
        df.sample(min_count / size, seed=0)
        .groupBy(*keys)
        .count()
        .filter(f"count >= {min_count}")
        .drop("count")
    )


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate for a column's non-null hot keys (see ``find_hot_keys``), to route them to a separate plan.

    With no hot keys it is always false and Spark prunes that branch. With too many to list, all non-null keys match.
    """
    is_not_null = F.col(key).isNotNull()
    hot_keys = [
        row[key]
        for row in find_hot_keys(df.filter(is_not_null), [key], _HOT_ROWS).take(
            _MOST_LISTED + 1
        )
    ]
    return (
        is_not_null & F.col(key).isin(hot_keys)
        if len(hot_keys) <= _MOST_LISTED
        else is_not_null
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salts: int = 64
) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides.

    Each key's ``left`` rows are hashed into ``salts`` buckets, and its ``right`` rows are replicated to every bucket.
    """
    salted_keys = [*keys, "_salt"]
    salted = repartition_across_cores(
        left.selectExpr("*", f"pmod(hash(*), {salts}) AS _salt"), *salted_keys
    )
    replicated = repartition_across_cores(
        right.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt"),
        *salted_keys,
    )
    return salted.join(replicated.hint("merge"), salted_keys).drop("_salt")
