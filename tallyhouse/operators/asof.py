"""As-of joins: match points in time to the preceding or nearest history entry.

Points and entries are unioned into one timeline, which avoids a range join. A window partitioned
by key alone would send a hot key to one task, so the timeline is split into hourly slices, with
high-volume hours split further. The first window runs over one row per key and slice to find the
entries adjacent to each slice that contains points. Those entries are replicated into the slice,
so the second window can be partitioned by key and slice.

Both inputs must have the key columns and the time column. The history must have at most one row
per key and time, and the points only a few, so aggregate duplicates first. Null keys and times
never match. Both inputs are materialized eagerly to avoid recomputing them for each window.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, named_columns
from tallyhouse.functions.timestamps import micros_between, seconds_between
from tallyhouse.operators.bursts import (
    EPOCH,
    compute_burst_boundaries,
    bucket_index_sql,
)
from tallyhouse.runtime import materialize_all


class _Direction(NamedTuple):
    """A search direction: output column, sort order and aggregate for a slice's closest entry."""

    column: str
    order: str
    closest: str


_BEFORE = _Direction("_before", "ASC", "max")
_AFTER = _Direction("_after", "DESC", "min")


def _last_non_null(expr: str, partition_by: str, order_by: str) -> str:
    frame = "ROWS UNBOUNDED PRECEDING"
    return f"last({expr}, true) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


def _with_neighbours(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    *directions: _Direction,
) -> DataFrame:
    """Append the closest entry's ``at`` and ``value`` per direction, including exact matches."""
    points, history = materialize_all(points, history)
    keys_sql = ", ".join(map(identifier, keys))
    time_sql = identifier(time)
    boundaries = compute_burst_boundaries(
        points.select(time).union(history.select(time)), time, timedelta(hours=1)
    )
    slice_sql = f"({time_sql} - {EPOCH}) DIV INTERVAL '1' HOUR + {bucket_index_sql(time, boundaries)}"
    entry_sql = f"nvl2({time_sql}, struct({time_sql} AS at, {identifier(value)} AS value), NULL)"
    entries = history.dropna(subset=list(keys)).select(
        *keys, *named_columns(_slice=slice_sql, _entry=entry_sql)
    )
    probes = points.select("*", *named_columns(_slice=slice_sql, _is_point="true"))

    probed_slices = (
        probes.dropna(subset=list(keys)).select(*keys, "_slice", "_is_point").distinct()
    )
    boundary_entries = entries.groupBy(*keys, "_slice").agg(
        *named_columns(
            _is_point="false", **{d.column: f"{d.closest}(_entry)" for d in directions}
        )
    )
    neighbours_sql = ", ".join(
        _last_non_null(d.column, keys_sql, f"_slice {d.order}, _is_point DESC")
        for d in directions
    )
    replicated_entries = (
        probed_slices.unionByName(boundary_entries, allowMissingColumns=True)
        .selectExpr("*", f"array({neighbours_sql}) AS _neighbours")
        .filter("_is_point AND _slice IS NOT NULL")
        .select(*keys, "_slice", *named_columns(_entry="explode(_neighbours)"))
        .filter("_entry IS NOT NULL")
    )

    candidates = entries.union(replicated_entries).select(
        "*", *named_columns(_is_point="false", **{time: "_entry.at"})
    )
    closest_exprs = {
        d.column: _last_non_null(
            "_entry", f"{keys_sql}, _slice", f"{time_sql} {d.order}, _is_point"
        )
        for d in directions
    }
    return (
        probes.unionByName(candidates, allowMissingColumns=True)
        .select("*", *named_columns(**closest_exprs))
        .filter("_is_point")
    )


def _is_match(direction: _Direction, time: str, tolerance: timedelta | None) -> str:
    if tolerance is None:
        return f"{direction.column} IS NOT NULL"
    gap_sql = f"abs({micros_between(f'{direction.column}.at', identifier(time))})"
    return f"{gap_sql} <= {tolerance // timedelta(microseconds=1)}"


def join_latest(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Append ``value`` from the latest entry at or before each point, within ``tolerance``."""
    return _with_neighbours(points, history, keys, time, value, _BEFORE).selectExpr(
        *map(identifier, points.columns),
        f"IF({_is_match(_BEFORE, time, tolerance)}, _before.value, NULL) AS {identifier(value)}",
    )


def join_nearest(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Append ``value`` from the entry nearest to each point, and its distance as ``gap_seconds``.

    Ties are broken by the smaller value.
    """

    def candidate_sql(direction: _Direction) -> str:
        gap_sql = f"abs({seconds_between(f'{direction.column}.at', identifier(time))})"
        match_sql = f"struct({gap_sql} AS gap, {direction.column}.value AS value)"
        return f"IF({_is_match(direction, time, tolerance)}, {match_sql}, NULL)"

    return (
        _with_neighbours(points, history, keys, time, value, _BEFORE, _AFTER)
        .selectExpr(
            "*", f"least({candidate_sql(_BEFORE)}, {candidate_sql(_AFTER)}) AS _best"
        )
        .selectExpr(
            *map(identifier, points.columns),
            f"_best.value AS {identifier(value)}",
            "_best.gap AS gap_seconds",
        )
    )
