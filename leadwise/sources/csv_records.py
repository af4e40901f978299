"""Split CSV files into numbered records in parallel, including files with quoted line breaks.

A task that starts in the middle of a file cannot know whether it is inside a quoted field, so each
input split tracks the quote state of its lines for both cases. One summary row per split then
resolves the actual initial state and the record offset, and multiline records are reassembled.

Counting quotes gives the correct state for most lines. However, a quote in the middle of an
unquoted field, as in `3/4" bolt`, does not open a quoted field, so each line is matched against the
CSV field grammar instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from leadwise.errors import InputError
from leadwise.sources.scratch import materialize

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)
_SPLIT_KEY = ["file", "split_start"]
# Quote state at the end of a line or split (1 = inside quotes, 0 = outside), by initial state.
_END_STATE_COLUMNS = ["from_outside", "from_inside"]


def split_records(
    spark: SparkSession, path: str, has_header: bool = True, line_end: str = "\n"
) -> DataFrame:
    """Return each record's `text` and 1-based `record_no`, numbered across files in name order.

    Headers and empty lines are skipped. A file that ends inside a quoted field is truncated and
    raises `InputError`.
    """
    lines = materialize(
        _track_quote_state(spark.read.text(path, lineSep=line_end)), "csv-lines"
    )
    splits = materialize(_resolve_split_states(lines, has_header), "csv-splits")
    if truncated_split := splits.filter("is_cut_short").first():
        raise InputError(f"{truncated_split.file} ends inside a quoted field")

    offset_in_split = col("closed")[col("entry")]
    numbered = lines.join(splits, _SPLIT_KEY).filter(
        col("before_in_file") + offset_in_split >= int(has_header)
    )
    numbered = numbered.select(
        (col("before") + offset_in_split + 1).alias("record_no"),
        struct("split_start", "line_id", "text").alias("line"),
        expr("ends[entry] = 0 AND coalesce(starts[entry], entry) = 0 AS is_whole"),
    )
    single_line = (
        numbered.filter("is_whole")
        .select("record_no", "line.text")
        .filter(_is_non_empty_line())
    )
    text = array_join(sort_array(collect_list("line"))["text"], line_end)
    multiline = numbered.filter("NOT is_whole").groupBy("record_no").agg(text)
    return single_line.union(multiline).selectExpr(
        "record_no",
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text",
    )


def _is_non_empty_line() -> Column:
    return ~col("text").isin("", "\r")


def _accumulate_end_states(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row `_END_STATE_COLUMNS` with `ends`, an array of cumulative end states.

    Each row preserves the state, toggles it, or resets it to a fixed value. The cumulative state is
    therefore the last reset value (or the initial state), flipped by the parity of later toggles.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside, inside, toggles = *map(col, _END_STATE_COLUMNS), col("swaps")
    last_reset = last(
        when(outside == inside, outside + toggles), ignorenulls=True
    ).over(running_window)
    end_states = [
        ((coalesce("settled", lit(initial_state)) + toggles) % 2).cast("int")
        for initial_state in (0, 1)
    ]
    return (
        rows.withColumn("swaps", count_if(outside > inside).over(running_window))
        .withColumn("settled", last_reset)
        .select(
            *rows.drop(*_END_STATE_COLUMNS).columns, array(*end_states).alias("ends")
        )
    )


def _closed_record_counts() -> list[Column]:
    """Return aggregates that count completed records, one per initial state of the split."""
    return [
        count_if((col("ends")[initial_state] == 0) & _is_non_empty_line())
        for initial_state in (0, 1)
    ]


def _track_quote_state(scan: DataFrame) -> DataFrame:
    """Compute each line's `starts` and `ends` states and prior `closed` count per initial state."""
    text = col("value")
    line_end_states = [
        when(
            text.contains('"'),
            concat(lit('"' * initial_state), text).rlike(_ENDS_IN_QUOTES_PATTERN),
        )
        .otherwise(bool(initial_state))
        .cast("int")
        .alias(name)
        for initial_state, name in enumerate(_END_STATE_COLUMNS)
    ]
    lines = scan.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_id"),
        text.alias("text"),
        *line_end_states,
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("line_id")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    closed_counts = array(
        *(count.over(preceding_window) for count in _closed_record_counts())
    )
    return _accumulate_end_states(lines, split_window).withColumns(
        {"starts": lag("ends").over(split_window), "closed": closed_counts}
    )


def _resolve_split_states(lines: DataFrame, has_header: bool) -> DataFrame:
    """Compute each split's `entry` state, `before_in_file` offset and data offset `before`."""
    last_end_states = max_by("ends", "line_id")
    summaries = lines.groupBy(_SPLIT_KEY).agg(
        *(
            last_end_states[initial_state].alias(name)
            for initial_state, name in enumerate(_END_STATE_COLUMNS)
        ),
        array(*_closed_record_counts()).alias("counts"),
    )
    file_window = Window.partitionBy("file").orderBy("split_start")
    # A single-partition window is safe here: it has only one row per split, i.e. per scan task.
    global_window = Window.partitionBy(lit(0)).orderBy(*_SPLIT_KEY)
    count = col("counts")[col("entry")]
    contains_header = (col("before_in_file") == 0) & (count > 0) & lit(has_header)
    is_last = lead("split_start").over(file_window).isNull()
    return (
        _accumulate_end_states(summaries, file_window)
        .withColumn("entry", lag(col("ends")[0], default=0).over(file_window))
        .withColumn("before_in_file", F.sum(count).over(file_window) - count)
        .select(
            *(*_SPLIT_KEY, "entry", "before_in_file"),
            (
                F.sum(count - contains_header.cast("int")).over(global_window) - count
            ).alias("before"),
            (is_last & (col("ends")[0] == 1)).alias("is_cut_short"),
        )
    )
