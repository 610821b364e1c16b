"""A left join for fact tables whose join keys may be heavily skewed.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. The lookup table is usually an aggregate on the join key, which reuses its own shuffle, so
a hot key would end up in one task. This module salts hot keys instead.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import identifier

_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 1e-4
# Salted keys hash to arbitrary tasks, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses to decide whether to broadcast ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


def hot_key_shares(
    facts: DataFrame, keys: Sequence[str], min_share: float, fraction: float = 1.0
) -> dict[int, float]:
    """Return a mapping of key hash to share of rows, for keys above ``min_share``.

    Null is treated as a regular key. Sampling is safe because the shares only affect partitioning,
    never the join result.
    """
    hashes = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .selectExpr(f"{_key_hash(keys)} AS key")
    )
    # At most this many keys can exceed the threshold. Take one extra row for the rollup total.
    max_hot_keys = math.floor(1 / min_share)
    counts = dict(
        hashes.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    total = counts.pop(None, 0)
    return {
        key: count / total for key, count in counts.items() if count > min_share * total
    }


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    num_salts: int,
) -> DataFrame:
    """Left-join with each hot key split over ``num_salts`` salts and its lookup row replicated.

    The salt is derived from the input partition id. This distributes even identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    is_hot = f"{_key_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    salted_facts = facts.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_lookup = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


@dataclass(frozen=True)
class _KeyColumns:
    """Cache key for a fact table's join key columns, compared by plan hash and estimated size."""

    rows: DataFrame = field(compare=False)
    plan: int
    size: int


@functools.lru_cache(maxsize=32)
def _sample_key_frequencies(keys: _KeyColumns, tasks: int) -> dict[int, float]:
    """Sample hot key shares. Cached so that reports on the same stored table avoid a rescan."""
    # More tasks lower the hot key threshold, which requires a larger sample.
    sample_bytes = _SAMPLE_BYTES * math.ceil(tasks / 200)
    fraction = max(sample_bytes / max(keys.size, sample_bytes), _MIN_SAMPLE_FRACTION)
    return hot_key_shares(keys.rows, keys.rows.columns, 0.5 / tasks, fraction)


def _skew_aware_join(
    facts: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    sql_conf = facts.sparkSession._jsparkSession.sessionState().conf()
    if estimate_size_bytes(lookup_df) > sql_conf.autoBroadcastJoinThreshold():
        tasks = sql_conf.numShufflePartitions()
        keys_df = facts.select(*keys)
        shares = _sample_key_frequencies(
            _KeyColumns(keys_df, keys_df.semanticHash(), estimate_size_bytes(keys_df)),
            tasks,
        )
        if shares:
            num_salts = math.ceil(_SALTS_PER_TASK * tasks * max(shares.values()))
            return salted_join(facts, lookup_df, keys, list(shares), num_salts)
    return facts.join(lookup_df, keys, "left")


def lookup(facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the columns of ``lookup_df`` to ``facts`` with a left join. Null keys never match.

    Uses a plain join if the lookup table is within Spark's broadcast threshold. Otherwise the fact
    keys are sampled eagerly, and any key that would fill over half a shuffle partition is salted.
    ``facts`` should therefore be cheap to scan, such as a stored table.
    """
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    joined = _skew_aware_join(facts, lookup_df, list(keys))
    return joined.selectExpr(*map(identifier, [*facts.columns, *lookup_columns]))
