"""Read a folder of ERP exports and planning sheets, one table per name in `schemas.TABLES`."""

import re
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadwise.errors import InputError, MissingColumnsError, MissingInput
from leadwise.functions.values import quote_identifier, parse_columns, parse_double
from leadwise.operators.joins import with_hot_values
from leadwise.operators.versions import get_latest_per_key
from leadwise.session import run_concurrently
from leadwise.sources.csv_files import read_csv_text, read_numbered_csv
from leadwise.sources.files import Location
from leadwise.sources.sampling import find_hot_values, sample_if_large
from leadwise.sources.schemas import TABLES, Field
from leadwise.sources.scratch import lasting_scratch

# A single-file table no larger than a row group is read by one task. Parsing values costs
# several times as much as reading them, so such tables are repartitioned first.
_MIN_BYTES_PER_TASK = 128 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# The source types that can be safely cast to each declared type.
_COMPATIBLE_SOURCE_TYPES = {
    "string": (
        "string",
        "void",
        "date",
        "timestamp",
        "timestamp_ntz",
        "decimal",
        *_INTEGER_TYPES,
    ),
    "double": ("string", "void", "float", "double", "decimal", *_INTEGER_TYPES),
    "bigint": ("string", *_INTEGER_TYPES),
    "binary": ("binary", "void"),
}


def _normalize_header(header: str) -> str:
    """Strip line breaks and any trailing annotation from a header, as in `品號 (MB)`."""
    return re.split(r"[ (]", re.sub(r"[\r\n]", "", header).strip())[0]


def _find_header(field: Field, headers: Sequence[str]) -> str | None:
    """Find a field's header, matching by name, then exact caption, then caption prefix."""
    if field.name in headers:
        return field.name
    for matches in (str.__eq__, str.startswith):
        for caption in field.captions:
            for header in headers:
                if matches(_normalize_header(header), caption):
                    return header
    return None


def _find_headers(source_df: DataFrame, table: str) -> dict[str, str | None]:
    """Map each declared field to its header, skipping headers that are another field's caption."""
    fields = TABLES[table].fields
    headers = source_df.columns
    header_by_field = {}
    for field in fields:
        reserved = {
            caption
            for other in fields
            if other is not field
            for caption in other.captions
        }
        candidates = [
            header for header in headers if _normalize_header(header) not in reserved
        ]
        header_by_field[field.name] = _find_header(field, candidates)
    return header_by_field


def conform_to_schema(
    source_df: DataFrame, table: str, optional: Collection[str] = ()
) -> DataFrame:
    """Rename, reorder and cast the source columns to match the table's declared schema.

    A missing column raises an error, unless declared optional or in `optional`; then it is null.
    """
    headers = _find_headers(source_df, table)
    source_types = dict(source_df.dtypes)
    columns, missing = [], []
    for field in TABLES[table].fields:
        header = headers[field.name]
        if header is None:
            if field.required and field.name not in optional:
                missing.append(field.name)
            columns.append(expr(f"CAST(NULL AS {field.type}) AS {field.name}"))
        elif (source_types[header], field.type) == ("string", "double"):
            columns.append(parse_double(header).alias(field.name))
        elif source_types[header].split("(")[0] in _COMPATIBLE_SOURCE_TYPES[field.type]:
            columns.append(
                expr(
                    f"TRY_CAST({quote_identifier(header)} AS {field.type}) AS {field.name}"
                )
            )
        else:
            raise InputError(
                f"{table}.{field.name} is {source_types[header]}, not {field.type}"
            )
    if missing:
        raise MissingColumnsError(table, missing)
    return source_df.select(columns)


class ErpExport:
    """Reader for the tables in a folder, stored as `<table>.parquet` (preferred) or `<table>.csv`.

    A table may be one file or a folder of files. `row_id` is optional for a single file, whose rows
    are already ordered, and for a folder of CSV files, which are read in file name order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._stored: dict[str, DataFrame] = {}
        self._samples: dict[str, DataFrame | None] = {}
        self._hot_values: dict[str, dict[str, list[str | None]]] = {}
        self._numbered_here: set[str] = set()

    def has(self, table: str) -> bool:
        return self._locate(table) is not None

    def has_column(self, table: str, column: str) -> bool:
        return _find_headers(self.stored(table), table)[column] is not None

    def has_lasting_ids(self, table: str) -> bool:
        """Return whether `row_id` is stable across exports rather than derived from row position."""
        self.stored(table)
        return table not in self._numbered_here

    def require(self, *tables: str) -> None:
        """Validate that the tables exist with their required columns, reporting all errors."""

        def validate_table(table: str) -> InputError | None:
            try:
                self.raw(table)
            except InputError as error:
                return error
            return None

        checks = [partial(validate_table, table) for table in dict.fromkeys(tables)]
        errors = [error for error in run_concurrently(self.spark, checks) if error]
        if errors:
            raise (
                errors[0]
                if len(errors) == 1
                else InputError("; ".join(map(str, errors)))
            )

    def stored(self, table: str) -> DataFrame:
        """Return a table with its source schema and values."""
        if table not in self._stored:
            with lasting_scratch():
                self._stored[table] = self._open(table)
        return self._stored[table]

    def raw(self, table: str, optional: Collection[str] = ()) -> DataFrame:
        """Return a table conformed to its declared schema, with values as exported."""
        return conform_to_schema(self.stored(table), table, optional)

    def read(self, table: str, optional: Collection[str] = ()) -> DataFrame:
        """Return all rows of a table with parsed values; missing and invalid values are null."""
        return with_hot_values(
            parse_columns(self.raw(table, optional)), self.hot_values(table)
        )

    def versions(self, table: str) -> DataFrame:
        """Read a table for callers that keep the latest row per key and so tolerate duplicates."""
        return self.read(table)

    def hot_values(self, table: str) -> dict[str, list[str | None]]:
        """Return the skewed values of a large table's join keys (`links`)."""
        self.stored(table)
        if (sample := self._samples.pop(table, None)) is not None:
            all_columns = [field.name for field in TABLES[table].fields]
            parsed_df = parse_columns(
                conform_to_schema(sample, table, optional=all_columns)
            )
            self._hot_values[table] = find_hot_values(parsed_df, TABLES[table].links)
        return self._hot_values.get(table, {})

    def current(self, table: str, optional: Collection[str] = ()) -> DataFrame:
        """Return the latest exported row per key, dropping rows with a null in any key column."""
        latest_df = get_latest_per_key(self.read(table, optional), TABLES[table].key)
        return with_hot_values(latest_df, self.hot_values(table))

    def fingerprint(self, *tables: str) -> int | None:
        """Return a hash that changes when any of the tables' files is added, removed or rewritten."""
        paths = [location.path for location in map(self._locate, tables) if location]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def _locate(self, table: str) -> Location | None:
        candidates = (
            self.folder / f"{table}.{extension}" for extension in ("parquet", "csv")
        )
        return next((location for location in candidates if location.exists()), None)

    def _open(self, table: str) -> DataFrame:
        location = self._locate(table)
        if location is None:
            raise MissingInput(f"table {table} not found in {self.folder}")
        is_csv = location.path.endswith(".csv")
        read = partial(read_csv_text, self.spark) if is_csv else self.spark.read.parquet
        df = read(location.path)
        if table == "holidays" and _find_headers(df, table)["holiday"] is None:
            # A calendar may be a headerless list of dates. Any title row parses as an invalid date.
            df = read(location.path, has_header=False) if is_csv else df
            date_expr = quote_identifier(df.columns[0]) if df.columns else "NULL"
            return df.selectExpr(f"{date_expr} AS holiday")
        file_size = location.file_size()
        needs_row_id = (
            TABLES[table].fields[0].name == "row_id" and "row_id" not in df.columns
        )
        if needs_row_id:
            self._numbered_here.add(table)
        if needs_row_id and is_csv:
            df = read_numbered_csv(self.spark, location.path, "row_id")
        if TABLES[table].links:
            self._samples[table] = sample_if_large(df)
        if file_size is None:
            return df
        if needs_row_id and not is_csv:
            df = df.selectExpr("_metadata.row_index + 1 AS row_id", "*")
        num_partitions = min(
            file_size // _MIN_BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        if num_partitions > 1 and file_size <= _ROW_GROUP_BYTES:
            return df.repartition(num_partitions, quote_identifier(df.columns[0]))
        return df
