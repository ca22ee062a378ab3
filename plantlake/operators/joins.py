"""Skew-aware joins against lookup tables that grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Sample 1 in N rows to estimate key frequencies. The estimate only affects shuffle partitioning.
ESTIMATE_STRIDE = 100
ROWS_PER_SALT = 50_000
MAX_SALTS = 8_192
# Caps the broadcast list of hot keys. Any excluded key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def join_lookups(
    rows: DataFrame, row_id: Column | str, **tables: DataFrame
) -> DataFrame:
    """Left-join ``rows`` to each lookup table, using its keyword name as the join key.

    ``join_lookups(stops, "source_id", machine=machines)`` joins on ``machine``. Tables within the
    session's broadcast threshold rely on Spark's automatic broadcast. Larger tables use a shuffle
    join, with hot keys (including null) salted by ``row_id`` to spread them across tasks.
    """
    shuffle_keys = [key for key, table in tables.items() if not fits_broadcast(table)]
    joined_df = rows
    hot_keys = _find_hot_keys(rows, shuffle_keys, row_id) if shuffle_keys else None
    for key, table in tables.items():
        if key in shuffle_keys:
            joined_df = _salted_join(joined_df, table, key, row_id, hot_keys)
        else:
            joined_df = joined_df.join(table, key, "left")
    return joined_df


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop unmatched rows with a broadcast semi-join to reduce a downstream shuffle.

    Matching rows are always kept. If ``keys_df`` is too large to broadcast, all rows are returned.
    """
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(keys_df, keys_df.columns, "left_semi").select(*rows.columns)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the optimizer puts the table within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_id: Column | str
) -> DataFrame:
    """Return the hash and salt count of each key value that needs more than one task.

    All key columns are sampled in a single pass.
    """
    key_hashes = array(*(xxhash64(lit(key), key) for key in keys))
    salt_counts = (
        rows.filter(pmod(F.hash(row_id), lit(ESTIMATE_STRIDE)) == 0)
        .select(explode(key_hashes).alias("_key_hash"))
        .groupBy("_key_hash")
        .agg(ceil(count("*") * ESTIMATE_STRIDE / ROWS_PER_SALT).alias("_salts"))
    )
    return (
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: Column | str,
    hot_keys: DataFrame,
) -> DataFrame:
    # Equal keys of different types, such as int and bigint, must get the same hash on both sides.
    key_hash = xxhash64(
        lit(key), col(key).try_cast(rows.schema[key].dataType.simpleString())
    )
    n_salts = expr(f"least(coalesce(_salts, 1), {MAX_SALTS})")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", key_hash)
            .join(broadcast(hot_keys), "_key_hash", "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )

    # The salt is deterministic, so a retried task sends each row to the same partition.
    salted_df = add_salt(rows, pmod(xxhash64(row_id), n_salts))
    replicated_lookup = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")
