"""Streaming queries over receipt lines. Headers, orders and items are static startup snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    trunc,
    try_divide,
)

from leadwise.functions.labels import item_prefix
from leadwise.operators import cleaning, delivery_risk, item_history, purchasing
from leadwise.plans import datasets
from leadwise.plans.purchasing.order_book import OrderBook
from leadwise.settings import CleaningRules
from leadwise.sources.erp import ErpExport
from leadwise.sources.journal import Journal
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store
from leadwise.streaming.feed import Feed, LiveTable, for_each_batch, keep_aggregate

LIVE_FACT_COLUMNS = [
    "row_id",
    *purchasing.ORDER_LINE_KEY,
    "item_id",
    "order_date",
    "due_date",
    "receipt_date",
    *purchasing.FACT_DAYS,
]

_RECEIPT_COLUMNS = [*item_history.RECEIPT_ORDER, "lead_days"]


def _stream_facts(feed: Feed, erp: ErpExport) -> DataFrame:
    """Return the fact stream. Headers and orders are bucketed, so only receipt lines shuffle."""
    order_book = OrderBook.write(erp, Store.temporary(erp.spark))
    return order_book.facts(feed.read(erp.spark, "receipt_lines"))


def _stream_eligible_receipts(
    feed: Feed, erp: ErpExport, rules: CleaningRules
) -> DataFrame:
    purchased_df = materialize(
        datasets.purchased(erp, rules).select("item_id"), "purchased-items"
    )
    return cleaning.filter_eligible_receipts(
        _stream_facts(feed, erp), purchased_df, rules
    )


def append_facts(feed: Feed, erp: ErpExport, store: Store) -> LiveTable:
    """Append each incoming line to Parquet exactly once, as a delay fact with an `is_late` flag."""
    facts_df = _stream_facts(feed, erp).selectExpr(
        *LIVE_FACT_COLUMNS, "delay_days > 0 AS is_late"
    )
    folder = store.root / "live_receipt_facts"
    writer = facts_df.writeStream.format("parquet").option("path", folder.path)
    query = feed.start(writer, store, folder.name)
    return LiveTable(
        query, lambda: store.spark.read.schema(facts_df.schema).parquet(folder.path)
    )


def track_delay_stats(
    feed: Feed, erp: ErpExport, store: Store, rules: CleaningRules = CleaningRules()
) -> LiveTable:
    """Maintain running delay statistics for item names with at least `rules.min_receipts` receipts.

    Outliers are not removed, because detecting them depends on future receipts. The state holds
    integer sums, so arrival order cannot affect floating-point rounding.
    """
    delay = col("delay_days").cast("long")
    count = F.count("*")
    mean = F.sum(delay) / count
    sum_squared_deviations = greatest(
        F.sum(delay * delay) - F.sum(delay) * mean, lit(0)
    )
    stats_df = (
        _stream_eligible_receipts(feed, erp, rules)
        .groupBy("item_name")
        .agg(
            count.alias("receipt_count"),
            mean.alias("delay_mean"),
            sqrt(try_divide(sum_squared_deviations, count - 1)).alias("delay_std"),
            F.min("delay_days").alias("delay_min"),
            F.max("delay_days").alias("delay_max"),
        )
    )
    filtered_df = stats_df.filter(col("receipt_count") >= rules.min_receipts)
    result_df = filtered_df.select("*", delivery_risk.origin_distance())
    return keep_aggregate(result_df, feed, store, "live_item_delay_stats")


def track_monthly_status(
    feed: Feed, erp: ErpExport, store: Store, rules: CleaningRules = CleaningRules()
) -> LiveTable:
    """Maintain counts of late, early and on-time deliveries per booking month and item family."""
    status = delivery_risk.delivery_status()
    booked_df = _stream_eligible_receipts(feed, erp, rules).filter(
        "document_date IS NOT NULL"
    )
    counts_df = booked_df.groupBy(
        trunc("document_date", "month").alias("month_start"),
        item_prefix(col("item_id"), rules.prefixes).alias("prefix"),
    ).agg(
        *[
            count_if(status == name).alias(f"{name}_count")
            for name in delivery_risk.STATUSES
        ],
        (count_if(status == "late") / F.count("*")).alias("late_share"),
    )
    return keep_aggregate(counts_df, feed, store, "live_monthly_delivery_status")


def _merge_item_summaries(summaries_df: DataFrame) -> DataFrame:
    counts_df = summaries_df.groupBy("item_id").agg(
        F.sum("receipt_count").alias("receipt_count")
    )
    latest_df = item_history.get_latest_receipts(
        summaries_df.select("item_id", inline("latest"))
    )
    averages_df = latest_df.groupBy("item_id").agg(
        min_by("row_id", "recency").alias("last_row_id"),
        F.max("order_date").alias("last_order_date"),
        *item_history.latest_averages(),
        collect_list(struct(*_RECEIPT_COLUMNS)).alias("latest"),
    )
    return counts_df.join(averages_df, "item_id")


def track_lead_averages(
    feed: Feed, erp: ErpExport, store: Store, rules: CleaningRules = CleaningRules()
) -> LiveTable:
    """Maintain each item's mean lead time over its last three and five receipts by order date.

    Only the five latest receipts per item are stored, since older ones can never re-enter the
    window.
    """
    journal = Journal(store, table_name := "live_lead_averages")

    def merge_batch(summaries_df: DataFrame, batch_id: int) -> None:
        if (previous_df := journal.before(batch_id)) is not None:
            summaries_df = summaries_df.unionByName(
                previous_df.select(summaries_df.columns)
            )
        journal.write(batch_id, _merge_item_summaries(summaries_df))

    incoming_df = _stream_eligible_receipts(feed, erp, rules).select(
        "item_id",
        expr("1L AS receipt_count"),
        array(struct(*_RECEIPT_COLUMNS)).alias("latest"),
    )
    query = feed.start(for_each_batch(incoming_df, [], merge_batch), store, table_name)
    return LiveTable(query, lambda: journal.last().drop("latest"))
