"""Streaming web event jobs: deduplicated ingestion, the daily funnel and tracking gaps."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import identifier, named_columns
from tallyhouse.functions.text import row_fingerprint
from tallyhouse.models import funnel
from tallyhouse.models.integrity import tracking_gaps
from tallyhouse.models.silver import clean_table
from tallyhouse.runtime import session_settings
from tallyhouse.sources.dated_log import DatedLog
from tallyhouse.sources.partitions import overwrite_all
from tallyhouse.sources.schemas import empty_table
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.totals import update_running_totals

_TABLE = "fact_web_events"
_FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Approximate memory overhead per field in a task, excluding string contents.
_FIELD_BYTES = 16


@dataclass(kw_only=True)
class EventIngest(StreamJob):
    """Cleans, deduplicates and appends events, however often or late duplicates arrive.

    Rows that differ only in ``load_date`` are duplicates. Duplicates share an event date, so a
    batch is checked only against the stored fingerprints for its own dates. The table itself
    serves as the deduplication state, so no unbounded state store is needed.

    Each batch is repartitioned to about ``task_bytes`` of rows per task, with the job's
    ``partitions`` as the minimum partition count.
    """

    task_bytes: int = 128 << 20

    def start(self, events: DataFrame) -> StreamingQuery:
        return self._run(events)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log = DatedLog(self.spark, self.path)
        incoming = self._fingerprinted(batch_df)
        new_events = log.unseen(
            self._cleaned(incoming), _FINGERPRINT_COLUMNS, batch_id
        ).select(incoming.columns)
        with session_settings(
            batch_df.sparkSession, {_SHUFFLE_PARTITIONS_KEY: self._tasks_for(batch_df)}
        ):
            log.append(self._cleaned(self._without_copies(new_events)), batch_id)

    def read(self) -> DataFrame:
        schema = self._cleaned(
            self._fingerprinted(empty_table(self.spark, _TABLE))
        ).schema
        return DatedLog(self.spark, self.path).read(schema).drop(*_FINGERPRINT_COLUMNS)

    def daily_counts(self) -> DataFrame:
        """Count stored events, purchases and flagged events per day."""
        count_aggs = named_columns(
            events="count(*)",
            purchases="count_if(event_type = 'purchase')",
            flagged_events="count_if(is_event_ts_bad = 1 OR is_customer_id_prefix_bad = 1)",
        )
        return self.read().groupBy("event_date").agg(*count_aggs)

    def _tasks_for(self, batch_df: DataFrame) -> int:
        string_columns = [
            identifier(name) for name, dtype in batch_df.dtypes if dtype == "string"
        ]
        size_exprs = [
            f"coalesce(octet_length({column}), 0L)" for column in string_columns
        ]
        row_bytes_expr = " + ".join(
            [*size_exprs, str(_FIELD_BYTES * len(batch_df.columns))]
        )
        total_bytes = batch_df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0
        min_partitions = int(batch_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
        return max(min_partitions, math.ceil(total_bytes / self.task_bytes))

    @staticmethod
    def _fingerprinted(raw_df: DataFrame) -> DataFrame:
        hash_columns = [name for name in raw_df.columns if name != "load_date"]
        return raw_df.select(
            "*",
            *named_columns(
                **dict(zip(_FINGERPRINT_COLUMNS, row_fingerprint(hash_columns)))
            ),
        )

    @staticmethod
    def _without_copies(events: DataFrame) -> DataFrame:
        """Deduplicate events, repartitioning first so no task holds whole input files in memory."""
        num_partitions = int(events.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
        grouped = events.repartition(num_partitions, *_FINGERPRINT_COLUMNS).groupBy(
            events.drop("load_date").columns
        )
        return grouped.agg(*named_columns(load_date="min(load_date)")).select(
            events.columns
        )

    @staticmethod
    def _cleaned(events: DataFrame) -> DataFrame:
        return funnel.with_event_date(clean_table(_TABLE, events))


@dataclass
class DailyFunnel(StreamJob):
    """Maintains the strict daily funnel, using the static ``products`` and ``channels``.

    A visit's stages can arrive out of order, so each batch's visits are logged. Each batch looks
    up the previous state of its visits and increments the funnel counts only for newly reached
    stages.
    """

    products: DataFrame
    channels: DataFrame

    def start(self, events: DataFrame) -> StreamingQuery:
        cleaned = clean_table(_TABLE, events)
        return self._run(
            cleaned.select("event_ts_dt", "event_type", *funnel.VISIT_KEYS[1:])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log = DatedLog(self.spark, f"{self.folder}/visits")
        incoming = log.append_and_read(funnel.build_funnel_visits(batch_df), batch_id)
        existing = log.earlier_on_the_days_of(incoming, batch_id)
        deltas = funnel.segment_counts(
            self._newly_counted(existing, incoming), self.products
        )
        agg_exprs = {stage: f"sum({stage})" for stage in funnel.STAGES}
        totals = update_running_totals(
            deltas, f"{self.folder}/totals", batch_id, funnel.SEGMENT_KEYS, agg_exprs
        )
        overwrite_all(funnel.with_rates(totals, self.channels), self.path)

    @staticmethod
    def _newly_counted(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"known.{key} <=> arrived.{key}" for key in funnel.VISIT_KEYS)
        )
        matched = existing.alias("known").join(
            incoming.alias("arrived"), join_condition, "left_semi"
        )
        partial_visits = incoming.selectExpr("*", "0 AS is_earlier").union(
            matched.selectExpr("*", "1")
        )
        previous_flag_aggs = {
            f"{c}_before": f"max({c} * is_earlier)" for c in funnel.STAGES.values()
        }
        current = funnel.reached_stages()
        previous = funnel.reached_stages(list(previous_flag_aggs))
        return funnel.merge_visits(partial_visits, **previous_flag_aggs).select(
            "*",
            *named_columns(
                **{
                    stage: f"{current[stage]} - {previous[stage]}"
                    for stage in funnel.STAGES
                }
            ),
        )


@dataclass
class TrackingGaps(StreamJob):
    """Maintains the daily rates of anonymous events and unlinked purchases.

    The state is one row per day, so the whole table is overwritten after each batch.
    """

    target_percent: int = 10

    def start(self, events: DataFrame) -> StreamingQuery:
        gaps = tracking_gaps(clean_table(_TABLE, events), self.target_percent)
        return self._run(gaps, "complete")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite_all(batch_df, self.path)
