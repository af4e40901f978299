"""Parsing rules for exported values, shared by all jobs.

Exports are dirty in predictable ways: arbitrary whitespace padding, `nan` for missing values, a
trailing `.0` added by spreadsheets, and several date formats. Each parser takes the name of a raw
column and returns a typed value, or null if the value is missing or invalid.

Parsers run on every cell of the largest tables, so they use plain comparisons as a fast path for
clean values and fall back to a regular expression for the rest. Each references its expensive
subexpression only once: if a table's generated code exceeds 8 KB, the JVM won't JIT-compile it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    expr,
    format_string,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    repeat,
    replace,
    when,
    year,
)
from pyspark.sql.types import DoubleType, StringType, StructField

ColumnParser = Callable[[str], Column]

_TRIM_PATTERN = r"(?Us)^\s*+(.*\S)"
_NOT_NAN_PREFIX = r"(?Us)^\s*+(?![nN][aA][nN]\s*\z)"
_TEXT_PATTERN = rf"{_NOT_NAN_PREFIX}(.*\S)"
_KEY_PATTERN = rf"{_NOT_NAN_PREFIX}(.*(?=\.0\s*\z)|.*\S)"
_LENIENT_KEY_PATTERN = rf"{_NOT_NAN_PREFIX}([^.]*[^.\s])"
_NUMBER_PATTERN = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\z"
_FLOAT_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_YEAR_PATTERN = r"(?:19|2[01])[0-9]{2}"
_DATE_SUFFIX_PATTERN = r"(?: .*|\s*)\z"
_COMPACT_DATE_PATTERN = rf"^{_YEAR_PATTERN}[0-9]{{4}}(?: |\z)"
_ANY_DATE_PATTERN = (
    rf"(?Us)^\s*({_YEAR_PATTERN})(?:([0-9]{{2}})([0-9]{{2}})|([-/])([0-9]{{1,2}})\4([0-9]{{1,2}}))"
    rf"(?:\.0)?{_DATE_SUFFIX_PATTERN}"
)
_LENIENT_DATE_PATTERN = (
    rf"(?Us)^\s*({_YEAR_PATTERN})([0-9]{{2}})([0-9]{{2}})\s*(?:\..*)?\z"
)
_SERIAL_DATE_PATTERN = rf"(?Us)^\s*([0-9]{{5}})(?:\.[0-9]+)?{_DATE_SUFFIX_PATTERN}"

# Spreadsheets store dates as the number of days since this epoch.
SERIAL_EPOCH = "1899-12-30"


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and brackets in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(value: Column) -> Column:
    """Trim all Unicode whitespace; Spark's `trim` removes only the ASCII space."""
    return regexp_extract(value, _TRIM_PATTERN, 1)


def blank_to_null(value: Column) -> Column:
    """Convert empty or whitespace-only strings to null, leaving other values unchanged."""
    return when(value.rlike(r"(?U)\S"), value)


def _cast_quantity(quantity: Column, data_type: str) -> Column:
    """Cast a quantity to `data_type`, mapping null to 0 and failing on overflow.

    Defaulting an overflow to 0 would hide shortages for the largest requirements.
    """
    error_message = format_string(
        "the quantity %s is too large to be counted; correct it", quantity
    )
    fallback = when(quantity.isNull(), 0).otherwise(raise_error(error_message))
    return coalesce(quantity.try_cast(data_type), fallback)


def whole_units(quantity: Column) -> Column:
    """Truncate a quantity toward zero; 0 if null. Fails the job on 64-bit overflow."""
    return _cast_quantity(quantity, "long")


def exact_units(quantity: Column) -> Column:
    """Cast a quantity to six decimals for exact sums; 0 if null. Fails above 32 integer digits."""
    return _cast_quantity(quantity, "decimal(38, 6)")


def _is_clean_sql(col_sql: str) -> str:
    """Build a fast-path SQL predicate that accepts only unpadded text that cannot be `nan`."""
    return f"{col_sql} >= '!' AND {col_sql} < 'N' AND substring({col_sql}, -1) BETWEEN '!' AND '~'"


def _extract(col_sql: str, pattern: str, is_clean: str) -> Column:
    return expr(
        f"nullif(IF({is_clean}, {col_sql}, regexp_extract({col_sql}, r'{pattern}', 1)), '')"
    )


def text(name: str) -> Column:
    """Parse trimmed text. Empty strings and `nan` (case-insensitive) become null."""
    col_sql = quote_identifier(name)
    return _extract(col_sql, _TEXT_PATTERN, _is_clean_sql(col_sql))


def key(name: str) -> Column:
    """Parse a document key as text, keeping leading zeros and removing one trailing `.0`."""
    col_sql = quote_identifier(name)
    return _extract(
        col_sql,
        _KEY_PATTERN,
        f"{_is_clean_sql(col_sql)} AND NOT endswith({col_sql}, '.0')",
    )


def strip_point_zero(value: Column) -> Column:
    """Remove every `.0` from a spreadsheet key such as `5101.0-2403.0`; null if left empty."""
    return nullif(strip(replace(value, lit(".0"))), lit(""))


def date(name: str) -> Column:
    """Parse a yyyyMMdd, yyyy-M-d or yyyy/M/d date in 1900-2199; a `.0` or a time may follow."""
    col_sql = quote_identifier(name)
    compact_sql = f"concat_ws('-', left({col_sql}, 4), substring({col_sql}, 5, 2), substring({col_sql}, 7, 2))"
    fallback_sql = (
        f"regexp_replace({col_sql}, r'{_ANY_DATE_PATTERN}|^.*', '$1-$2$5-$3$6')"
    )
    normalized_sql = (
        f"IF({col_sql} RLIKE r'{_COMPACT_DATE_PATTERN}', {compact_sql}, {fallback_sql})"
    )
    return expr(f"try_cast(nullif({normalized_sql}, '--') AS DATE)")


def parse_spreadsheet_date(name: str) -> Column:
    """Parse a spreadsheet cell containing a date string or a five-digit serial date."""
    days = nullif(
        regexp_extract(col(quote_identifier(name)), _SERIAL_DATE_PATTERN, 1), lit("")
    )
    serial_date = date_add(lit(SERIAL_EPOCH).cast("date"), days.cast("int"))
    return coalesce(date(name), when(year(serial_date) >= 1900, serial_date))


def quantity(name: str) -> Column:
    """Read a double column, converting NaN and infinite values to null."""
    col_sql = quote_identifier(name)
    return expr(f"IF(abs({col_sql}) < double('inf'), {col_sql}, NULL)")


def parse_double(name: str) -> Column:
    """Parse a quantity exported as text into a double: null if missing, NaN if not numeric."""
    value = text(name)
    return when(~value.rlike(_FLOAT_PATTERN), float("nan")).otherwise(
        value.try_cast("double")
    )


def number(name: str) -> Column:
    """Parse a finite number from text: digits with an optional sign and fractional part."""
    value_sql = f"double(nullif(regexp_extract({quote_identifier(name)}, r'{_NUMBER_PATTERN}', 1), ''))"
    return expr(f"nullif(nullif({value_sql}, double('inf')), double('-inf'))")


def loose_key(name: str) -> Column:
    """Parse a key leniently for reconciliation, keeping everything before the first dot."""
    col_sql = quote_identifier(name)
    return _extract(
        col_sql,
        _LENIENT_KEY_PATTERN,
        f"{_is_clean_sql(col_sql)} AND NOT contains({col_sql}, '.')",
    )


def loose_sequence(name: str) -> Column:
    """Parse a `loose_key` and zero-pad it to four characters, without truncating longer values."""
    value = loose_key(name)
    return concat(repeat(lit("0"), 4 - length(value)), value)


def loose_date(name: str) -> Column:
    """Parse a date from the text before the first dot. Only the ERP format, yyyyMMdd, is valid."""
    normalized_sql = f"regexp_replace({quote_identifier(name)}, r'{_LENIENT_DATE_PATTERN}|^.*', '$1-$2-$3')"
    return expr(f"try_cast(nullif({normalized_sql}, '--') AS DATE)")


def reader_for(field: StructField) -> ColumnParser:
    """Select the parser for a raw column based on its data type and name."""
    if field.dataType == DoubleType():
        return quantity
    if field.dataType != StringType():
        return col
    if field.name == "work_order" or field.name.endswith(("_type", "_no", "_seq")):
        return key
    if field.name == "holiday" or field.name.endswith(("_date", "_start", "_end")):
        return date
    return number if field.name.endswith("_days") else text


def loose_reader_for(field: StructField) -> ColumnParser:
    """Select a parser like `reader_for`, but use the lenient parsers for keys and dates."""
    parser = reader_for(field)
    if parser is key:
        return loose_sequence if field.name.endswith("_seq") else loose_key
    return loose_date if parser is date else parser


def parse_columns(
    raw_df: DataFrame, get_parser: Callable[[StructField], ColumnParser] = reader_for
) -> DataFrame:
    """Parse each column of a raw batch or streaming DataFrame with the parser for its field."""
    return raw_df.select(
        [get_parser(field)(field.name).alias(field.name) for field in raw_df.schema]
    )
