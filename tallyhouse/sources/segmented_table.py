"""A log-structured Parquet table whose write cost scales with the size of each change."""

import itertools
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.files import Location, VersionLog
from tallyhouse.sources.partitions import overwrite_all

type Combine = Callable[[DataFrame], DataFrame]


class SegmentedTable:
    """A table of named parts under ``<folder>/<part>``, each a list of immutable segments.

    A commit adds one segment per part and takes effect atomically when its manifest is written, so
    an interrupted commit leaves the table unchanged. If later rows update earlier ones, the part's
    ``combine`` function merges any consecutive segments into their net rows. It is applied on read
    and during compaction, which merges ``fan_in`` or more segments once the newer ones together are
    at least as large as the oldest. Write amplification is therefore logarithmic. A part without
    ``combine`` is never compacted.

    Concurrent writers are not supported. A reader's files remain valid through the next commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parts: Mapping[str, Combine | None],
        fan_in: int = 8,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._parts = parts
        self._fan_in = fan_in
        self._manifests = VersionLog(spark, f"{folder}/manifests")

    def last_change(self) -> int | str | None:
        return self._manifest()["change"]

    def notes(self) -> dict:
        """Return the metadata accumulated across all commits."""
        return self._manifest()["notes"]

    def read(self, part: str = "rows") -> DataFrame:
        metadata = self._manifest()["parts"].get(part)
        if metadata is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder}")
        return self._combined(
            part, metadata["segments"], StructType.fromJson(metadata["schema"])
        )

    def commit(
        self, change_id: int | str, notes: Mapping | None = None, **rows: DataFrame
    ) -> None:
        """Append each part's ``rows``, unless ``change_id`` or a later one is already committed."""
        current = self._manifest()
        if current["change"] is not None and change_id <= current["change"]:
            return

        def append_segment(part: str) -> dict:
            return self._extended(part, rows[part], current["parts"].get(part, {}))

        parts = run_concurrently(self._spark, self._parts, append_segment)
        manifest = {
            "change": change_id,
            "notes": current["notes"] | dict(notes or {}),
            "parts": parts,
        }
        self._manifests.append(json.dumps(manifest))

    def _extended(self, part: str, rows: DataFrame, metadata: Mapping) -> dict:
        """Write a new segment, compact if needed, and return the part's updated manifest entry."""
        combine = self._parts[part]
        segments = list(metadata.get("segments", ()))
        used_slots = {segment["slot"] for segment in segments}
        # Reuse slots freed by compaction to keep storage bounded.
        free_slots = (slot for slot in itertools.count() if slot not in used_slots)

        def write_segment(df: DataFrame) -> dict:
            path = self._path(part, slot := next(free_slots))
            overwrite_all(df, path)
            return {"slot": slot, "bytes": Location(self._spark, path).size()}

        rows = combine(rows) if combine else rows
        segments.append(write_segment(rows))
        sizes = [segment["bytes"] for segment in segments]
        merge_starts = [
            i
            for i in range(len(sizes) - self._fan_in + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if combine and merge_starts:
            segments[merge_starts[0] :] = [
                write_segment(
                    self._combined(part, segments[merge_starts[0] :], rows.schema)
                )
            ]
        return {"schema": rows.schema.jsonValue(), "segments": segments}

    def _combined(
        self, part: str, segments: list[dict], schema: StructType
    ) -> DataFrame:
        paths = [self._path(part, segment["slot"]) for segment in segments]
        df = self._spark.read.schema(schema).parquet(*paths)
        combine = self._parts[part]
        return combine(df) if combine and len(paths) > 1 else df

    def _path(self, part: str, slot: int) -> str:
        return f"{self._folder}/{part}/{slot}"

    def _manifest(self) -> dict:
        version = self._manifests.latest()
        if not version:
            return {"change": None, "notes": {}, "parts": {}}
        return json.loads(self._manifests.text(version))
