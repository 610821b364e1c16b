"""Gold tables that are updated incrementally from daily loads.

A load is the set of silver rows that share a ``load_date``, passed here as an ISO date string. Both
tables persist the state they need, so applying a load reads only that load from the silver layer.
They also record a row count and checksum per load to detect changes to already applied loads.
"""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import flag
from tallyhouse.functions.sql import literal, named_columns
from tallyhouse.functions.text import row_fingerprint
from tallyhouse.models import fulfillment, funnel
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.profile import union_all
from tallyhouse.sources.dated_log import DatedLog
from tallyhouse.sources.files import VersionLog
from tallyhouse.sources.partitions import (
    collect_distinct_dates,
    overwrite_all,
    overwrite_partitions,
    read_partitioned,
)
from tallyhouse.sources.segmented_table import SegmentedTable

type Ledger = dict[str, list[int]]

_DERIVED_SUFFIXES = ("_clean", "_dt", "_num", "_bad")
_ORDER_KEY = "order_id_clean"
_PARCEL_MERGE_AGGREGATES = {
    **fulfillment.PARCEL_MERGE_AGGREGATES,
    "reported": "max(reported)",
}


class ChangedLoadError(RuntimeError):
    """Raised when a load's source rows differ from those that were applied."""


def get_load_dates(*tables: DataFrame) -> list[str]:
    """Return the distinct non-null load dates across the tables, in ascending order."""
    load_dates = collect_distinct_dates(
        union_all(df.select("load_date") for df in tables), "load_date"
    )
    return sorted(load_dates - {None})


def _build_ledger(*tables: DataFrame, checksums: bool = True) -> Ledger:
    """Compute each load's row count and an order-independent checksum of its raw columns."""

    def hash_rows(df: DataFrame) -> DataFrame:
        raw_cols = sorted(
            name for name in df.columns if not name.endswith(_DERIVED_SUFFIXES)
        )
        return df.select(
            "load_date",
            *named_columns(hash=row_fingerprint(raw_cols)[0] if checksums else "0L"),
        )

    aggregates = named_columns(rows="count(*)", checksum="sum(shiftright(hash, 40))")
    load_stats = (
        union_all(map(hash_rows, tables))
        .groupBy(*named_columns(load="string(load_date)"))
        .agg(*aggregates)
    )
    ledger = {load_date: stats for load_date, *stats in load_stats.collect()}
    if None in ledger:
        raise ValueError(f"{ledger[None][0]} row(s) have no load_date")
    return ledger


class IncrementalTable(ABC):
    """Base class for persisted tables that track the last applied load as a high-water mark."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the persisted table."""

    @abstractmethod
    def last_load(self) -> str | None:
        """Return the high-water mark load date, or None if the table was never built."""

    @abstractmethod
    def ledger(self) -> Ledger:
        """Return the row count and checksum of every applied load."""

    @abstractmethod
    def _fold_in(self, end_date: str, new_loads: Ledger, *new_rows: DataFrame) -> None:
        """Merge ``new_rows``, record ``new_loads`` and set the high-water mark to ``end_date``."""

    def apply(self, end_date: str, *sources: DataFrame) -> None:
        """Apply the rows with ``last_load < load_date <= end_date`` as a single batch.

        The first call builds the table. Reapplying a load is a no-op.
        """
        last_load = self.last_load()
        if last_load is None or last_load < end_date:
            date_filter = (
                f"{self._later_than(last_load)} AND NOT ({self._later_than(end_date)})"
            )
            new_rows = [
                df.filter(f"{date_filter} OR load_date IS NULL") for df in sources
            ]
            self._fold_in(end_date, _build_ledger(*new_rows), *new_rows)

    def verify(self, *sources: DataFrame, checksums: bool = True) -> None:
        """Raise ``ChangedLoadError`` if any load up to ``last_load`` does not match the ledger.

        Loads that are entirely absent from the sources are treated as archived. Checksums require
        a source scan. Without them only ``load_date`` is read, which still detects row count changes.
        """
        if (last_load := self.last_load()) is None:
            return
        old_rows = (df.filter(f"NOT ({self._later_than(last_load)})") for df in sources)
        actual = _build_ledger(*old_rows, checksums=checksums)
        expected = self.ledger()
        fields = slice(None if checksums else 1)
        changed_loads = [
            load
            for load in actual
            if actual[load][fields] != expected.get(load, [])[fields]
        ]
        if changed_loads:
            raise ChangedLoadError(
                f"Load(s) {', '.join(sorted(changed_loads))} changed after being applied. "
                "Deliver the rows under a new load_date, or rebuild into a new folder."
            )

    def catch_up(self, *sources: DataFrame, checksums: bool = True) -> None:
        """Verify the applied loads, then apply pending loads one at a time, oldest first.

        If the table does not exist yet, it is built from all loads in a single batch.
        """
        self.verify(*sources, checksums=checksums)
        last_load = self.last_load()
        pending_loads = get_load_dates(
            *(df.filter(self._later_than(last_load)) for df in sources)
        )
        for load_date in pending_loads if last_load else pending_loads[-1:]:
            self.apply(load_date, *sources)

    @staticmethod
    def _later_than(load_date: str | None) -> str:
        return f"load_date > DATE {literal(load_date)}" if load_date else "true"


class IncrementalFulfillment(IncrementalTable):
    """Incremental order fulfillment, with ``last_load_date``, built from orders and shipments.

    Each load appends its order lines and a partial aggregate of its parcels per order. Existing
    data is neither read nor rewritten, regardless of how many lines an order has. The aggregates
    are merged and joined to the lines on read, so late-arriving orders match earlier parcels.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = SegmentedTable(
            spark, folder, {"lines": None, "parcels": self._merged}
        )

    def read(self) -> DataFrame:
        summary_cols = named_columns(**fulfillment.SHIPMENT_SUMMARY)
        rollup = self._table.read("parcels").select(
            _ORDER_KEY, *summary_cols, "reported"
        )
        joined = fulfillment.with_lateness(
            lookup(self._table.read("lines"), rollup, [_ORDER_KEY])
        )
        return fulfillment.with_revenue(joined).selectExpr(
            "* EXCEPT (reported)", "greatest(load_date, reported) AS last_load_date"
        )

    def last_load(self) -> str | None:
        return self._table.last_change()

    def ledger(self) -> Ledger:
        return self._table.notes()

    def _fold_in(
        self,
        end_date: str,
        new_loads: Ledger,
        order_lines: DataFrame,
        shipments: DataFrame,
    ) -> None:
        parcels = fulfillment.parcels(shipments, reported="load_date").dropna(
            subset=_ORDER_KEY
        )
        self._table.commit(end_date, new_loads, lines=order_lines, parcels=parcels)

    @staticmethod
    def _merged(parcels: DataFrame) -> DataFrame:
        return parcels.groupBy(_ORDER_KEY).agg(
            *named_columns(**_PARCEL_MERGE_AGGREGATES)
        )


class IncrementalFunnel(IncrementalTable):
    """Incremental strict daily funnel, built from web events and partitioned by event date.

    A late-arriving view can qualify an earlier cart event, so the dates affected by a load are
    recomputed from a log of all their visits. Other partitions are left unchanged. Updates never
    read from the output table, so an interrupted run can be resumed safely.
    """

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, channels: DataFrame
    ) -> None:
        self._spark = spark
        self._products = products
        self._channels = channels
        self._visits = DatedLog(spark, f"{folder}/visits")
        self._changes = VersionLog(spark, f"{folder}/loads")
        self.path = f"{folder}/rows"

    def read(self) -> DataFrame:
        """Read the funnel, with ``was_rebuilt`` set to 1 for dates overwritten by the last load."""
        schema = f"{funnel.FUNNEL_SCHEMA}, written_by string"
        was_rebuilt = flag(f"written_by = {literal(self.last_load() or '')}")
        return read_partitioned(self._spark, self.path, schema).selectExpr(
            "event_date",
            "* EXCEPT (event_date, written_by)",
            f"{was_rebuilt} AS was_rebuilt",
        )

    def last_load(self) -> str | None:
        return self._state()["through"]

    def ledger(self) -> Ledger:
        return self._state()["loads"]

    def _state(self) -> dict:
        version = self._changes.latest()
        return (
            json.loads(self._changes.text(version))
            if version
            else {"through": None, "loads": {}}
        )

    def _fold_in(self, end_date: str, new_loads: Ledger, events: DataFrame) -> None:
        version = self._changes.latest()
        visits = self._visits.append_and_read(
            funnel.build_funnel_visits(events), version
        )
        if version:
            existing_visits = self._visits.earlier_on_the_days_of(visits, version)
            visits = funnel.merge_visits(visits.unionByName(existing_visits))
        daily_funnel = (
            funnel.build_strict_funnel(visits, self._products, self._channels)
            .selectExpr("*", f"{literal(end_date)} AS written_by")
            .repartition(self._spark.sparkContext.defaultParallelism, "event_date")
        )
        overwrite = overwrite_partitions if version else overwrite_all
        overwrite(daily_funnel, self.path, "event_date")
        self._changes.append(
            json.dumps({"through": end_date, "loads": self.ledger() | new_loads})
        )
