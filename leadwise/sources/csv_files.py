"""Read and write spreadsheet-compatible CSV files that round-trip without data loss."""

from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_csv, isnotnull, lit, to_date, when
from pyspark.sql.types import DateType, StructType

from leadwise.errors import InputError, MissingInput, require_columns
from leadwise.functions.values import quote_identifier
from leadwise.sources.csv_records import split_records
from leadwise.sources.files import Location
from leadwise.sources.scratch import materialize_steps

# Without a BOM, spreadsheets decode UTF-8 using the local code page and garble Chinese text.
BYTE_ORDER_MARK = "\ufeff"
SLASH_DATE_FORMAT = "yyyy/MM/dd"
DASH_DATE_FORMAT = "yyyy-MM-dd"

# Keep each file within the spreadsheet row limit.
ROWS_PER_FILE = 1_000_000
_LINE_ENDING_SAMPLE_BYTES = 1 << 16

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, date_format: str = SLASH_DATE_FORMAT) -> None:
    """Write a new folder of UTF-8 files, each with a byte-order mark (BOM) and a header.

    Nulls become empty fields. The BOM is written as a prefix of the first column name.
    """
    first_column = df.columns[0]
    bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    writer = bom_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, dateFormat=date_format)


def _read_multiline_csv(spark: SparkSession, path: str, has_header: bool) -> DataFrame:
    """Read with Spark's built-in multiline CSV reader, which cannot split a file across tasks."""
    if not Location(spark, path).exists():
        raise MissingInput(f"no CSV files at {path}")
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, header=has_header, multiLine=True, mode="FAILFAST"
    )
    return df.toDF(*[name.removeprefix(BYTE_ORDER_MARK) for name in df.columns])


def read_csv_text(spark: SparkSession, path: str, has_header: bool = True) -> DataFrame:
    """Read CSV files that share the same header, or have none, with all columns as strings.

    If any file exceeds the maximum partition size, all files are split into records first.
    """
    df = _read_multiline_csv(spark, path, has_header)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if Location(spark, path).largest_file_size() <= max_partition_bytes:
        return df
    return read_numbered_csv(spark, path, "_record_no", has_header).drop("_record_no")


def read_numbered_csv(
    spark: SparkSession, path: str, record_no_col: str, has_header: bool = True
) -> DataFrame:
    """Read CSV as strings using multiple tasks per file, and prepend a 1-based record number.

    The new column, `record_no_col`, replaces any existing column of that name. Records with the
    wrong field count raise `InputError`, which reports their total and the position of the first.
    """
    scan = _read_multiline_csv(spark, path, has_header)
    if not scan.columns:
        return scan.withColumn(record_no_col, lit(None).cast("long"))
    first_file = Location(spark, unquote(min(scan.inputFiles())))
    sample = first_file.read_bytes(_LINE_ENDING_SAMPLE_BYTES)
    is_uncompressed = first_file.name.lower().endswith((".csv", ".txt"))
    line_end = (
        "\r" if is_uncompressed and b"\r" in sample and b"\n" not in sample else "\n"
    )

    schema = ", ".join(f"cell{i} string" for i in range(len(scan.columns)))
    options = {**_CSV_OPTIONS, "header": False, "columnNameOfCorruptRecord": "misfit"}
    parsed = from_csv("text", f"{schema}, misfit string", options)
    observation = Observation()
    corrupt_record_no = when(isnotnull("cells.misfit"), F.col("record_no"))
    aliased_cols = [
        F.col(f"cells.cell{i}").alias(name) for i, name in enumerate(scan.columns)
    ]
    data_cols = [
        col
        for col, name in zip(aliased_cols, scan.columns, strict=True)
        if name != record_no_col
    ]

    def parse_records() -> DataFrame:
        records = split_records(spark, path, has_header, line_end).withColumn(
            "cells", parsed
        )
        metrics = count(corrupt_record_no).alias("count"), F.min(
            corrupt_record_no
        ).alias("first")
        return records.observe(observation, *metrics).select(
            F.col("record_no").alias(record_no_col), *data_cols
        )

    df = materialize_steps(spark, parse_records, "csv-records")
    corrupt_count, first_corrupt_no = observation.get.values()
    if corrupt_count:
        raise InputError(
            f"{corrupt_count} records of {path} don't have {len(scan.columns)} fields; "
            f"the first is number {first_corrupt_no}"
        )
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_format: str = SLASH_DATE_FORMAT,
) -> DataFrame:
    """Read CSV files in the `write_csv` format, selecting and casting `schema` columns by name."""
    df = read_csv_text(spark, path)
    require_columns(df, schema.names, path)
    columns = []
    for field in schema:
        raw_col = F.col(quote_identifier(field.name))
        is_date = field.dataType == DateType()
        typed_col = (
            to_date(raw_col, date_format) if is_date else raw_col.cast(field.dataType)
        )
        columns.append(typed_col.alias(field.name))
    return df.select(columns)


def observe_null_columns(
    df: DataFrame, exclude: Collection[str] = ()
) -> tuple[DataFrame, Callable[[], list[str]]]:
    """Return `df` and a function that lists its all-null columns once it has been written.

    Columns in `exclude` are never listed.
    """
    candidates = [name for name in df.columns if name not in exclude]
    observation = Observation()
    if not candidates:
        return df, list
    observed_df = df.observe(
        observation,
        *[count(F.col(quote_identifier(name))).alias(name) for name in candidates],
    )
    return observed_df, lambda: [
        name for name, non_null_count in observation.get.items() if not non_null_count
    ]
