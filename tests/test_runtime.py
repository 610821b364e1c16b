"""Tests for scratch storage, scoped session settings and concurrent jobs."""

from types import SimpleNamespace

import pytest

from tallyhouse.runtime import (
    run_concurrently,
    keeps_only_its_result,
    materialize,
    materialize_all,
    create_rolling_store,
    create_scratch_folder,
    scratch_tables,
    session_settings,
)
from tallyhouse.sources.files import Location


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        scratch_df = store(spark.range(5))
        result_df = materialize(scratch_df.filter("id > 2"))
    assert not any(Location(spark, path).exists() for path in scratch_df.inputFiles())
    assert result_df.count() == 2


def test_job_deletes_intermediate_tables_and_keeps_result(spark):
    scratch_dfs = []

    @keeps_only_its_result
    def duplicate_rows(df):
        scratch_dfs.extend(materialize_all(df, df))
        return scratch_dfs[0].union(scratch_dfs[1])

    assert duplicate_rows(spark.range(3)).count() == 6
    assert not any(
        Location(spark, path).exists() for df in scratch_dfs for path in df.inputFiles()
    )


def test_rolling_store_reuses_two_directories(spark):
    store, df, directories = create_rolling_store(spark), spark.range(3), set()
    for _ in range(5):
        df = store(df.selectExpr("2 * id AS id"))
        directories |= {path.rpartition("/")[0] for path in df.inputFiles()}
    assert sorted(row.id for row in df.collect()) == [0, 32, 64]
    assert len(directories) == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_session_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 9,
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "9"]
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, range(4), lambda n: row_counts.append(spark.range(6 // n).count())
        )
    assert sorted(row_counts) == [2, 3, 6]
