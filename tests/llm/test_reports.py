"""Test the edge-case guarantees shared by all operators, and the reports built on them."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, language, quality, reports, sql, toxicity
from tallyhouse.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.documents import split_by_bitmap_filter
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.secrets import find_secrets
from tallyhouse.llm.sharding import assign_shards
from tests.llm.corpus import SCHEMA
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    get_physical_plan,
    collect_tuples,
    written_plans,
)

ROWS = [
    (1, "one"),
    (1, "another"),
    (None, "no id"),
    (2, None),
    (2, None),
    (None, None),
    (3, ""),
]
# Names that collide with the operators' intermediate columns and some of their output columns.
INTERNAL_COLUMNS = (
    "value KEY found row_key word bits id line lines tokens count label source node certified a.b"
).split()
OUTPUT_COLUMNS = [
    "score",
    "n_words",
    "size",
    "secrets",
    "token_ids",
    "n_near",
    "kept",
    "kept_bytes",
]


def benchmark(docs):
    return make_df(
        docs.sparkSession, "item_id long, text string", [(1, "not there"), (None, None)]
    )


def judged(docs):
    signals_df = quality.measure(docs)
    labels_df = docs.selectExpr("doc_id", "1 AS quality")
    return quality.apply_cutoffs(signals_df, quality.calibrate(signals_df, labels_df))


def scored(docs):
    model = toxicity.train(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    return toxicity.score_toxicity(docs, model)


NATIVE_OPERATORS = {
    "find_contamination": lambda docs: find_contamination(docs, benchmark(docs)),
    "drop_contaminated": lambda docs: drop_contaminated(docs, benchmark(docs)),
    "cut_contamination": lambda docs: cut_contamination(docs, benchmark(docs)),
    "lines": deduplicate_lines,
    "secrets": find_secrets,
}
OPERATORS = NATIVE_OPERATORS | {
    "quality": judged,
    "repeats": remove_repeats,
    "language": lambda docs: language.identify_language(docs, language.train(docs)),
    "toxicity": scored,
    "bpe": lambda docs: bpe.round_trip(docs, reports.default_tokenizer()),
    "sharding": lambda docs: assign_shards(docs, 3),
    "near_duplicates": drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_nulls_duplicate_rows_and_colliding_columns(spark, name):
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMNS, *OUTPUT_COLUMNS, "lang"], F.expr("'mine' || doc_id")
    )
    docs = make_df(spark, SCHEMA, ROWS).coalesce(1).withColumns(extra_columns)
    with written_plans() as plans:
        result = OPERATORS[name](docs)
    passthrough_columns = [
        "doc_id",
        "text",
        *(f"`{column}`" for column in INTERNAL_COLUMNS),
    ]
    assert_same_rows(
        result.select(passthrough_columns), docs.select(passthrough_columns)
    )
    assert len(result.collect()[0]) == len(
        {column.lower() for column in result.columns}
    )

    forbidden_pattern = "CartesianProduct|NestedLoopJoin" + "|Python|Arrow|Pandas" * (
        name in NATIVE_OPERATORS
    )
    assert not re.search(
        forbidden_pattern, "".join([*plans, get_physical_plan(result)])
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.quality_verdicts,
        reports.benchmark_overlap,
        reports.repeated_bytes,
        reports.predicted_languages,
        reports.repeated_lines,
        reports.toxicity_scores,
        reports.token_round_trip,
        reports.balanced_shards,
        reports.exposed_secrets,
        reports.near_duplicate_groups,
    ],
)
def test_report_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, report):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert collect_tuples(report(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "report", [reports.benchmark_overlap, reports.near_duplicate_groups]
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    result = report(spark, sample_dir)
    columns, expected = query_duckdb(sample_dir, sql.statement(report.__name__))
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.createDataFrame(pa.table({"key": np.arange(0, 30_000, 3)}))
    candidates_df, unmatched_df = split_by_bitmap_filter(
        spark.range(30_000), F.col("id"), members_df
    )
    assert candidates_df.where("id % 3 = 0").count() == 10_000
    assert 19_900 < unmatched_df.count() == 30_000 - candidates_df.count()
