"""Read and write CSV extracts: UTF-8, comma-separated, with a header and doubled-quote escaping."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier, literal
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.sources.csv_records import split_records
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import POSITION_COLUMNS, REQUIRED_COLUMNS, column_types

# Common null markers in exported data, matched exactly. "NA" is excluded because it is a sales
# region code.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROW_POSITION_SQL = (
    "struct(_metadata.file_path AS file, _metadata.file_block_start AS block, "
    "monotonically_increasing_id() AS row)"
)

_log = logging.getLogger(__name__)


def locate_sources(
    spark: SparkSession, source_dir: str, manifest: Iterable[str]
) -> dict[str, str]:
    """Find each table's source, a file or folder named ``<table>.csv`` or ``<table>``.

    Raises ``FileNotFoundError`` listing all missing sources.
    """
    names = set(Location(spark, source_dir).names())
    entries = {
        table: f"{table}.csv" if f"{table}.csv" in names else table
        for table in manifest
    }
    missing = [table for table, entry in entries.items() if entry not in names]
    if missing:
        raise FileNotFoundError(
            f"No CSV source in {source_dir} for: {', '.join(missing)}"
        )
    return {table: f"{source_dir}/{entry}" for table, entry in entries.items()}


def _has_large_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds ``spark.sql.files.maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if Location(spark, path).size() <= max_partition_bytes:
        return False
    files_df = spark.read.format("binaryFile").load(path)
    return (
        not files_df.filter(F.col("length") > max_partition_bytes)
        .select("length")
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    position_column: str | None = None,
) -> DataFrame:
    """Read CSV files with the given schema, or as string columns named by the header.

    Headers must match across files, and a row with the wrong number of fields fails the job.
    Multiline fields are supported, and large files are still read in parallel. If the files have no
    ``position_column``, it is added as a sort key that preserves file order.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    df = reader.csv(path, schema=schema, mode="FAILFAST")
    new_cols = [name for name in [position_column] if name and name not in df.columns]
    if _has_large_files(spark, path):
        if (records_df := split_records(spark, path)) is not None:
            options = {
                key: str(value)
                for key, value in _CSV_OPTIONS.items()
                if key != "header"
            }
            fields = F.from_csv(
                "record", df.schema.toDDL(), options | {"mode": "FAILFAST"}
            )
            parsed_df = records_df.select(fields.alias("fields"), "position")
            return parsed_df.select(
                "fields.*", *(parsed_df["position"].alias(name) for name in new_cols)
            )
        _log.warning(
            "%s has stray quotes or unusual headers, so each file gets one task", path
        )
    return df.select("*", *(F.expr(_ROW_POSITION_SQL).alias(name) for name in new_cols))


def replace_null_tokens(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace ``tokens`` with null in all string columns. Spark's ``nullValue`` takes only one."""
    if not tokens:
        return df
    tokens_sql = ", ".join(map(literal, tokens))
    columns = ((identifier(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *(
            (
                f"IF({name} IN ({tokens_sql}), NULL, {name}) AS {name}"
                if dtype == "string"
                else name
            )
            for name, dtype in columns
        )
    )


def cast_to_declared_types(
    df: DataFrame, types: Mapping[str, str], table: str, strict: bool = False
) -> DataFrame:
    """Cast string columns to their declared types.

    A value that cannot be cast becomes null. With ``strict`` it fails the job instead, reporting
    the table, column and value. ``12.0`` is accepted as an integer, since exporters write integers
    that way in columns containing nulls.
    """
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}

    def build_cast_expr(name: str) -> str:
        column = identifier(name)
        if name not in string_columns or types.get(name, "string") == "string":
            return column
        error_prefix = literal(
            f"{table}.{name} must be of type {types[name]} but holds: "
        )
        cast_exprs = (
            f"try_cast({column} AS {types[name]})",
            rf"try_cast(regexp_replace({column}, r'(?<=\d)\.0*$', '') AS {types[name]})",
            f"raise_error({error_prefix} || {column})" if strict else "NULL",
        )
        return (
            f"IF({column} IS NULL, NULL, coalesce({', '.join(cast_exprs)})) AS {column}"
        )

    return df.selectExpr(*map(build_cast_expr, df.columns))


def read_source_text(
    spark: SparkSession, path: str, table: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read a table's CSV source as strings, adding row positions if row order matters.

    Raises ``MissingColumnError`` if the header lacks a required column.
    """
    text_df = read_csv(spark, path, position_column=POSITION_COLUMNS.get(table))
    require_columns(
        text_df, REQUIRED_COLUMNS.get(table, "").split(), f"The source of {table}"
    )
    return replace_null_tokens(text_df, null_tokens)


def read_source(
    spark: SparkSession,
    path: str,
    table: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    strict: bool = False,
) -> DataFrame:
    """Read a table's CSV source with its declared schema, without further string cleaning."""
    text_df = read_source_text(spark, path, table, null_tokens)
    return cast_to_declared_types(text_df, column_types(table), table, strict)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    rows_per_file: int = 0,
    compression: str | None = None,
) -> None:
    """Write a CSV folder, by default with one file per task. Nulls are written as empty fields.

    ``read_csv`` detects the ``compression`` codec, such as ``gzip``, from the file extension.
    """
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.mode(mode).csv(path, compression=compression)
