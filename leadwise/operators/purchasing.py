"""Join purchase orders to goods receipts and build the receipt fact table.

When lines are joined to `headers`, a header may have several versions; the highest `row_id` is
used. If `bucketed` is set, headers and orders must be bucketed by key and already deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff

from leadwise.functions.labels import item_prefix
from leadwise.functions.values import whole_units
from leadwise.functions.workdays import business_days
from leadwise.operators.joins import (
    PARTITION_ID,
    repartition_by_id,
    join_bucketed,
    join_copartitioned,
    join_newest,
    join_on,
    lot_count,
    left_join_details,
    with_partition_id,
)
from leadwise.operators.versions import get_latest_per_key
from leadwise.settings import ITEM_PREFIXES

ORDER_KEY = ["po_type", "po_no"]
ORDER_LINE_KEY = [*ORDER_KEY, "po_seq"]
RECEIPT_KEY = ["receipt_type", "receipt_no"]
ITEM_COLUMNS = ["item_id", "item_name", "spec"]

ORDER_SHEET_COLUMNS = [
    *ORDER_LINE_KEY,
    "order_date",
    *ITEM_COLUMNS,
    "order_qty",
    "delivered_qty",
    "due_date",
    "confirmed_date",
]
FACT_DATES = [
    "order_date",
    "due_date",
    "document_date",
    "receipt_date",
    "inspection_date",
]
FACT_DAYS = ["lead_days", "promised_days", "delay_days"]
MATCH_METRICS_SQL = [
    "count(*) AS line_count",
    "count(order_date) AS matched_count",
    "try_divide(count(order_date), count(*)) AS match_rate",
]


def purchased_items(
    items: DataFrame, prefixes: Sequence[str] = ITEM_PREFIXES
) -> DataFrame:
    """Return the purchased items that match one of `prefixes`, with their stock in whole units."""
    return (
        items.filter(col("item_attr").isin("P", "p"))
        .select(
            "item_id",
            item_prefix(col("item_id"), prefixes).alias("prefix"),
            "on_hand",
            whole_units(col("on_hand")).alias("stock"),
        )
        .filter("prefix IS NOT NULL")
    )


def filter_purchased_items(df: DataFrame, purchased: DataFrame) -> DataFrame:
    """Keep the rows whose `item_id` is in `purchased`."""
    return join_on(df, purchased.select("item_id"), "item_id", "semi").select(
        df.columns
    )


def join_order_dates(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the order date from the latest header to each line, dropping lines without a header."""
    header_dates = headers.select(*ORDER_KEY, "row_id", "order_date")
    return join_newest(lines, header_dates, ORDER_KEY).select(ORDER_SHEET_COLUMNS)


def join_order_dates_copartitioned(
    headers: DataFrame, line_versions: DataFrame, num_partitions: int
) -> DataFrame:
    """Deduplicate order lines and add dates as in `join_order_dates`, partitioned by order key.

    A single shuffle serves the deduplication, the header join and the later join to receipt lines.
    """

    def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return get_latest_per_key(
            repartition_by_id(with_partition_id(df, ORDER_KEY, num_partitions)),
            [*key, PARTITION_ID],
        )

    header_dates = deduplicate(headers, ORDER_KEY).select(
        *ORDER_KEY, PARTITION_ID, "order_date"
    )
    lines = deduplicate(line_versions, ORDER_LINE_KEY)
    return join_copartitioned(lines, header_dates, ORDER_KEY).select(
        *ORDER_SHEET_COLUMNS, PARTITION_ID
    )


def build_order_sheet(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join the current headers to their order lines.

    Like `join_order_dates`, but a header without lines yields one row with null line columns.
    """
    header_dates = headers.select(*ORDER_KEY, "order_date")
    return left_join_details(header_dates, lines, ORDER_KEY).select(ORDER_SHEET_COLUMNS)


def filter_open_lines(orders: DataFrame, purchased: DataFrame) -> DataFrame:
    """Keep the order lines for purchased items that have no deliveries yet."""
    undelivered = orders.fillna({"delivered_qty": 0.0}).filter("delivered_qty <= 0")
    return filter_purchased_items(undelivered, purchased).select(
        *ORDER_LINE_KEY,
        *ITEM_COLUMNS,
        "order_qty",
        "delivered_qty",
        "order_date",
        "due_date",
    )


def _join_receipts_to_orders(
    lines: DataFrame,
    headers: DataFrame,
    how: str,
    orders: DataFrame,
    order_exprs: Sequence[str],
    bucketed: bool,
) -> DataFrame:
    """Join receipt lines to their headers, then left join `order_exprs` from their order lines.

    If the orders have a partition ID, the wide receipt lines are shuffled only once, to their
    order's partition. A key-only projection of the lines is joined to the headers first, to
    replicate each header to the partitions that need it.
    """
    if PARTITION_ID in orders.columns:
        lines = with_partition_id(lines, ORDER_KEY, lot_count(orders))
        matched_headers = join_newest(
            lines.select(*RECEIPT_KEY, PARTITION_ID), headers, RECEIPT_KEY
        )
        partition_headers = repartition_by_id(matched_headers).dropDuplicates(
            [*RECEIPT_KEY, PARTITION_ID]
        )
        receipts = join_copartitioned(
            repartition_by_id(lines), partition_headers, RECEIPT_KEY, how
        )
        order_details = orders.selectExpr(*ORDER_LINE_KEY, PARTITION_ID, *order_exprs)
        return join_copartitioned(receipts, order_details, ORDER_LINE_KEY, "left").drop(
            PARTITION_ID
        )
    join_headers, join_orders = (
        (join_bucketed, join_bucketed) if bucketed else (join_newest, join_on)
    )
    order_details = orders.selectExpr(*ORDER_LINE_KEY, *order_exprs)
    return join_orders(
        join_headers(lines, headers, RECEIPT_KEY, how),
        order_details,
        ORDER_LINE_KEY,
        "left",
    )


def receipt_facts(
    lines: DataFrame, headers: DataFrame, orders: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Join each receipt line to its order line and compute lead time metrics in business days.

    `lead_days` runs from order date to receipt date and `promised_days` from order date to due
    date; `delay_days` is their difference, positive when late. Lines without a receipt header are
    dropped; lines without a matching order get nulls.
    """
    header_details = headers.select(
        *RECEIPT_KEY, "row_id", "document_date", "receipt_date", "total_qty"
    )
    order_exprs = ["order_date", "order_qty", "delivered_qty", "due_date"]
    return (
        _join_receipts_to_orders(
            lines, header_details, "inner", orders, order_exprs, bucketed
        )
        .withColumns(
            {
                "lead_days": business_days(col("order_date"), col("receipt_date")),
                "promised_days": business_days(col("order_date"), col("due_date")),
            }
        )
        .selectExpr(
            "row_id",
            *RECEIPT_KEY,
            *ORDER_LINE_KEY,
            *ITEM_COLUMNS,
            "order_qty",
            "delivered_qty",
            "accepted_qty",
            "total_qty",
            *FACT_DATES,
            "lead_days",
            "promised_days",
            "lead_days - promised_days AS delay_days",
        )
    )


def reconcile_receipts(
    lines: DataFrame, headers: DataFrame, orders: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Compute each receipt line's slack: the calendar days from receipt to the agreed date.

    Unlike `receipt_facts`, this keeps every line, uses a fallback for each date, and reports
    early deliveries as positive.
    """
    header_dates = headers.select(
        *RECEIPT_KEY, "row_id", "document_date", "receipt_date"
    )
    order_exprs = ["order_date", "coalesce(confirmed_date, due_date) AS target_date"]
    end_date = coalesce("receipt_date", "inspection_date")
    return _join_receipts_to_orders(
        lines, header_dates, "left", orders, order_exprs, bucketed
    ).select(
        "row_id",
        *RECEIPT_KEY,
        *ORDER_LINE_KEY,
        *ITEM_COLUMNS,
        "accepted_qty",
        "unit",
        "order_date",
        "document_date",
        "receipt_date",
        "inspection_date",
        "target_date",
        coalesce("order_date", "document_date").alias("start_date"),
        end_date.alias("end_date"),
        datediff("target_date", end_date).alias("slack_days"),
    )


def match_rate(reconciled: DataFrame) -> DataFrame:
    """Return a single row with the count and rate of receipt lines matched to a dated order."""
    return reconciled.selectExpr(*MATCH_METRICS_SQL)
