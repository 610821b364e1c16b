"""Streaming telemetry jobs: daily device health and crash bursts."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import named_columns
from tallyhouse.models.devices import (
    MERGED_TOTALS,
    READING_DAY,
    daily_means,
    totals_per_type,
)
from tallyhouse.models.dimensions import DEVICE_KEY
from tallyhouse.models.silver import clean_table
from tallyhouse.operators.runs import merge_runs
from tallyhouse.sources.dated_log import DatedLog
from tallyhouse.sources.partitions import overwrite_all
from tallyhouse.sources.segmented_table import SegmentedTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.totals import update_running_totals

_TABLE = "fact_device_telemetry"
_CRASH_KEY = (DEVICE_KEY, "telemetry_ts_dt")


@dataclass
class DeviceHealth(StreamJob):
    """Maintains daily device health from running sums, so means weight all readings equally.

    Each batch is pre-aggregated per device before joining the static ``devices``. A stream-static
    join would be skewed, sending all of a hot device's readings in a batch to a single task.
    """

    devices: DataFrame
    products: DataFrame

    def start(self, telemetry: DataFrame) -> StreamingQuery:
        return self._run(clean_table(_TABLE, telemetry))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = totals_per_type(
            batch_df, self.devices, self.products, **READING_DAY
        )
        group_keys = [*READING_DAY, "product_type"]
        totals = update_running_totals(
            batch_totals, f"{self.folder}/totals", batch_id, group_keys, MERGED_TOTALS
        )
        overwrite_all(daily_means(totals), self.path)


@dataclass
class CrashBursts(StreamJob):
    """Sessionizes each device's crashes into bursts of closely spaced crashes.

    Each batch appends its deduplicated crashes as single-event runs. Nearby runs are merged on
    read and during compaction, so a late-arriving crash can extend a burst or merge two. Isolated
    crashes are stored as well, because late data may still turn them into a burst.
    ``gap`` is the maximum time between crashes in a burst and must not change across restarts.
    """

    gap: timedelta = timedelta(minutes=30)

    def start(self, telemetry: DataFrame) -> StreamingQuery:
        return self._run(
            clean_table(_TABLE, telemetry.filter("crash_flag = 1")).select(*_CRASH_KEY)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log = DatedLog(self.spark, f"{self.folder}/crashes")
        crashes = (
            batch_df.dropna()
            .distinct()
            .selectExpr("*", "date(telemetry_ts_dt) AS event_date")
        )
        incoming_crashes = log.append_and_read(crashes, batch_id)
        new_runs = log.unseen(incoming_crashes, _CRASH_KEY, batch_id).select(
            DEVICE_KEY,
            *named_columns(
                first_dt="telemetry_ts_dt", last_dt="telemetry_ts_dt", events="1L"
            ),
        )
        self._table().commit(batch_id, rows=new_runs)

    def read(self, min_crashes: int = 2) -> DataFrame:
        runs = self._table().read().filter(f"events >= {min_crashes}")
        return runs.select(
            DEVICE_KEY,
            *named_columns(
                first_crash_dt="first_dt", last_crash_dt="last_dt", crashes="events"
            ),
        )

    def _table(self) -> SegmentedTable:
        merge_fn = partial(merge_runs, key=DEVICE_KEY, gap=self.gap)
        return SegmentedTable(self.spark, self.folder, {"rows": merge_fn})
