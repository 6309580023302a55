"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import constant_array
from latewatch.session import is_broadcastable
from latewatch.sources.scratch import materialize_unless_scan

# Keys with more than this fraction of the rows are salted. Milder skew is left to adaptive query execution.
HOT_KEY_SHARE = 0.005

# Salted keys are hash-partitioned, so use several salts per task to balance the load.
SALTS_PER_TASK = 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join `rows` to a lookup table with one or a few rows per join key.

    If either side is broadcastable, the other is never shuffled. Otherwise hot keys are salted
    using `spread_by`, which must vary within a key, and only the lookup rows for those keys are
    replicated. Detecting hot keys takes two passes over the key columns, so `rows` is materialized
    first unless it is a plain scan. The salt is a deterministic hash, so a retried task assigns its
    rows to the same partitions.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        joined_df = rows.join(lookup, keys, how)
    elif is_broadcastable(
        (rows := materialize_unless_scan(rows, "rows-to-join")).select(*keys)
    ):
        joined_df = rows.join(
            lookup.join(rows.select(*keys), keys, "left_semi"), keys, how
        )
    else:
        key_hash = F.xxhash64(
            *[F.col(key).cast(rows.schema[key].dataType) for key in keys]
        )
        hot_keys = hot_key_salts(rows, key_hash)
        salt_counts = F.map_from_arrays(
            constant_array(hot_keys, "bigint"), constant_array(hot_keys.values(), "int")
        )
        num_salts = F.when(
            key_hash.isin(list(hot_keys)), salt_counts[key_hash]
        ).otherwise(1)
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined_df = (
            salted_df.join(replicated_lookup, [*keys, "_salt"], how)
            if hot_keys
            else rows.join(lookup, keys, how)
        )
    return joined_df.select(
        *rows.columns, *[column for column in lookup.columns if column not in keys]
    )


def hot_key_salts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salts for each hot key's hash, proportional to its row count.

    `freqItems` returns at most 1 / HOT_KEY_SHARE candidates, mostly false positives, so exact counts verify them.
    """
    hashes = rows.select(key_hash.alias("key"))
    candidates = hashes.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    counts = dict(
        hashes.groupBy(F.when(F.col("key").isin(candidates), F.col("key")))
        .count()
        .collect()
    )
    total_rows = sum(counts.values())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = {
        key: counts[key] / total_rows
        for key in candidates
        if counts[key] > HOT_KEY_SHARE * total_rows
    }
    return {
        key: math.ceil(SALTS_PER_TASK * num_partitions * share)
        for key, share in shares.items()
    }
