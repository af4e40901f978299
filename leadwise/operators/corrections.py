"""Change detection that distinguishes corrected receipt lines from withdrawals and additions."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from leadwise.operators.identity import paired_rows
from leadwise.operators.joins import join_on
from leadwise.operators.purchasing import ORDER_LINE_KEY, RECEIPT_KEY

LINE_KEY = ["export_no", "line_no"]

# Columns that must match, besides the receipt key, for each correction type, most reliable first:
# a changed quantity or description, a changed item or date, and a rebooking to another order line.
CORRECTION_MATCH_KEYS = (
    [*ORDER_LINE_KEY, "item_id", "inspection_date"],
    [*ORDER_LINE_KEY, "accepted_qty"],
    ["item_id", "accepted_qty"],
)


def _filter_to_matching_receipts(lines: DataFrame, other_lines: DataFrame) -> DataFrame:
    return join_on(
        lines, other_lines.select(RECEIPT_KEY).distinct(), RECEIPT_KEY, "semi"
    )


def classify_line_changes(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Return one row per changed line, with a `change_kind` of `added`, `corrected` or `withdrawn`.

    An added line corrects a withdrawn line of the same receipt if they match on one of the
    `CORRECTION_MATCH_KEYS`; lines with an incomplete receipt key never match. Each row has the new
    `line_no`, the old line's key, the latest values and the names of the `changed_columns`.
    `qty_change` treats null quantities as 0, so it sums to the change in the history's total.
    """
    value_cols = added.drop(*LINE_KEY).columns
    match_keys = [[*RECEIPT_KEY, *cols] for cols in CORRECTION_MATCH_KEYS]
    candidates = _filter_to_matching_receipts(
        added, withdrawn
    ), _filter_to_matching_receipts(withdrawn, added)
    pairs = paired_rows(*candidates, match_keys, LINE_KEY)
    new_df, old_df = (
        lines.select(
            struct(LINE_KEY).alias(f"{side}_place"), struct(value_cols).alias(side)
        )
        for lines, side in ((added, "new"), (withdrawn, "old"))
    )
    changes_by_kind = {
        "added": new_df.join(pairs, "new_place", "anti"),
        "corrected": pairs.join(new_df, "new_place").join(old_df, "old_place"),
        "withdrawn": old_df.join(pairs, "old_place", "anti"),
    }
    change_dfs = [
        df.withColumn("change_kind", lit(kind)) for kind, df in changes_by_kind.items()
    ]
    changed_cols_sql = ", ".join(
        f"IF(new.{name} <=> old.{name}, NULL, '{name}')" for name in value_cols
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), change_dfs
    ).selectExpr(
        "change_kind",
        "new_place.line_no",
        *(f"old_place.{name} AS old_{name}" for name in LINE_KEY),
        *(f"coalesce(new, old).{name} AS {name}" for name in value_cols),
        f"IF(change_kind = 'corrected', concat_ws(', ', {changed_cols_sql}), NULL) AS changed_columns",
        "coalesce(new.accepted_qty, 0) - coalesce(old.accepted_qty, 0) AS qty_change",
    )
