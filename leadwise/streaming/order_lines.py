"""Maintain a table of current purchase order lines from a stream of exported row versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from leadwise.functions.values import key, parse_columns
from leadwise.operators.purchasing import ORDER_LINE_KEY
from leadwise.operators.versions import key_not_null_sql, get_latest_per_key
from leadwise.sources.journal import Journal
from leadwise.sources.store import Store
from leadwise.streaming.feed import Feed, LiveTable, for_each_batch

_UPSERTS_TABLE = "live_po_lines"


def get_quarantine_journal(store: Store) -> Journal:
    """Return the journal of raw rows quarantined for having an incomplete key."""
    return Journal(store, "live_po_lines_quarantine")


def current_lines(store: Store) -> DataFrame:
    """Return the latest upserted version of each order line."""
    return get_latest_per_key(Journal(store, _UPSERTS_TABLE).read(), ORDER_LINE_KEY)


def track_order_lines(feed: Feed, store: Store) -> LiveTable:
    """Upsert each micro-batch, keeping the highest `row_id` per key regardless of arrival order.

    The state store holds each key's latest version, and a batch writes only the keys it contains.
    """

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = parse_columns(
            batch_df.filter("stray_id IS NULL").select("exported.*")
        ).selectExpr(
            *ORDER_LINE_KEY,
            *(
                "row_id",
                "item_id",
                "order_qty",
                "delivered_qty",
                "due_date",
                "confirmed_date",
            ),
            "coalesce(delivered_qty, 0) <= 0 AS is_undelivered",
        )
        Journal(store, _UPSERTS_TABLE).write(batch_id, latest_df)
        quarantined_df = batch_df.filter("stray_id IS NOT NULL").select("exported.*")
        get_quarantine_journal(store).write(batch_id, quarantined_df)

    versions_df = feed.raw(store.spark, "po_lines").select(
        *[key(name).alias(name) for name in ORDER_LINE_KEY],
        struct("*").alias("exported"),
    )
    quarantine_id = expr(
        f"IF({key_not_null_sql(ORDER_LINE_KEY)}, NULL, exported.row_id) AS stray_id"
    )
    latest_version = max_by("exported", "exported.row_id").alias("exported")
    state_df = versions_df.groupBy(*ORDER_LINE_KEY, quarantine_id).agg(latest_version)
    writer = for_each_batch(state_df, [], upsert).outputMode("update")
    return LiveTable(
        feed.start(writer, store, _UPSERTS_TABLE), lambda: current_lines(store)
    )
