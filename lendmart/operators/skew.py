"""Table size estimation and hot key detection.

These estimates only affect how work is distributed. They never change a result.
"""

import json
import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The random suffix prevents this helper column from colliding with an input column.
SALT_COUNT_COLUMN = f"_ways_{uuid.uuid4().hex[:8]}"

_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 7
# A key with fewer sampled rows than this is too small to cause a straggler task.
_MIN_SAMPLED_ROWS = 20

# Number of narrow rows that one task can sort or count in memory.
_ROWS_PER_TASK = 1_000_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, count: int) -> int:
    """Estimate a task count for ``count`` narrow rows that keeps cores busy and caps rows per task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, shuffle_partitions(rows)), math.ceil(count / _ROWS_PER_TASK))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would fill more than half an average shuffle partition, or None.

    `SALT_COUNT_COLUMN` holds the number of salts for each key. There are fewer hot keys than twice
    the number of shuffle partitions, so the result is safe to broadcast. It is built from literals,
    so both sides of a join see the same keys.
    """
    return hot_keys_of_each(rows, [keys])[0]


def hot_keys_of_each(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[DataFrame | None]:
    """Return the `find_hot_keys` result for each set of key columns from a single scan of ``rows``."""
    json_keys = F.array(*(F.to_json(F.struct(*keys)) for keys in key_sets))
    sampled = rows.sample(_SAMPLE_FRACTION, _SAMPLE_SEED).select(
        F.posexplode(json_keys).alias("set", "key")
    )
    counts = sampled.groupBy("set", "key").count()
    scale_factor = 2 * shuffle_partitions(rows) * len(key_sets)
    salt_count = F.ceil(
        F.col("count") * scale_factor / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts.filter((F.col("count") >= _MIN_SAMPLED_ROWS) & (salt_count > 1))
        .withColumn("count", salt_count)
        .collect()
    )
    return [
        _literal_keys(
            rows.select(*keys),
            {
                key: salt_count
                for set_index, key, salt_count in hot_keys
                if set_index == index
            },
        )
        for index, keys in enumerate(key_sets)
    ]


def _literal_keys(
    template_df: DataFrame, salt_counts: Mapping[str, int]
) -> DataFrame | None:
    """Build a DataFrame from JSON keys inlined in the query plan, needing no files or Python workers."""
    if not salt_counts:
        return None
    entries = F.explode(F.from_json(F.lit(json.dumps(salt_counts)), "map<string, int>"))
    entries_df = template_df.sparkSession.range(0, 1, numPartitions=1).select(
        entries.alias("key", SALT_COUNT_COLUMN)
    )
    return entries_df.withColumn("key", F.from_json("key", template_df.schema)).select(
        "key.*", SALT_COUNT_COLUMN
    )
