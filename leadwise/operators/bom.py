"""Bill of materials (BOM) transformations for work orders, products and processes."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from leadwise.functions.labels import work_order_key
from leadwise.functions.values import exact_units, whole_units, strip_point_zero
from leadwise.operators.bloom import BloomFilter
from leadwise.operators.joins import (
    hot_values,
    join_many_to_many,
    join_on,
    with_hot_values,
)
from leadwise.operators.ordered import sort_and_join
from leadwise.operators.production import NOT_STARTED
from leadwise.operators.purchasing import ITEM_COLUMNS

WORK_ORDER_KEY = ["mo_type", "mo_no"]

# The production status of a work order that hasn't been produced.
NOT_PRODUCED = "未生產"


def _with_work_order_key(lines: DataFrame) -> DataFrame:
    hot_key_parts = product(*[hot_values(lines, name) for name in WORK_ORDER_KEY])
    hot_keys = ["-".join(parts) if all(parts) else None for parts in hot_key_parts]
    keyed_df = lines.withColumn("work_order", work_order_key(*map(col, WORK_ORDER_KEY)))
    return with_hot_values(keyed_df, {"work_order": hot_keys})


def _with_product_name(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return join_on(
        lines, orders.select(*WORK_ORDER_KEY, "product_name"), WORK_ORDER_KEY
    )


def pending_plan(plan: DataFrame) -> DataFrame:
    """Return the plan rows that are neither produced nor started. Supports a streaming `plan`."""
    is_pending = (col("production_status") == NOT_PRODUCED) & (
        col("execution_status") == NOT_STARTED
    )
    return plan.filter(is_pending).selectExpr(
        "row_id AS plan_row_id",
        "work_order",
        "planned_start",
        "product_name",
        "process_name",
    )


def work_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the BOM lines of known work orders, with a `work_order` key in the plan's format."""
    return _with_work_order_key(
        join_on(lines, orders.select(WORK_ORDER_KEY), WORK_ORDER_KEY, "semi")
    )


def prefilter_lines_by_plan(
    lines: DataFrame, pending: DataFrame, count: int
) -> DataFrame:
    """Keep the BOM lines of about `count` pending plan rows, plus Bloom filter false positives."""
    bloom_filter = BloomFilter.of(pending, "work_order", count)
    return bloom_filter.thin_out(_with_work_order_key(lines)).drop("work_order")


def normalize_work_order_keys(lines: DataFrame) -> DataFrame:
    """Strip `.0` from the work order keys of `work_order_lines` to match uploaded plans."""
    key_parts = [strip_point_zero(col(name)) for name in WORK_ORDER_KEY]
    normalized_df = lines.withColumn("work_order", work_order_key(*key_parts))
    return with_hot_values(
        normalized_df, {"work_order": hot_values(lines, "work_order")}
    )


def filter_purchased_lines(
    lines: DataFrame, purchased_items: DataFrame, fractions: bool = False
) -> DataFrame:
    """Filter `work_order_lines` to purchased items and add each item's stock.

    Quantities are truncated to whole units, or kept as exact decimals if `fractions` is set.
    """
    to_units = exact_units if fractions else whole_units
    return join_on(
        lines, purchased_items.select("item_id", "on_hand"), "item_id"
    ).select(
        col("row_id").alias("bom_row_id"),
        "work_order",
        *ITEM_COLUMNS,
        to_units(col("required_qty")).alias("required_qty"),
        to_units(col("on_hand")).alias("stock"),
    )


def compute_material_requirements(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each pending plan row to the `filter_purchased_lines` rows of its work order."""
    return join_many_to_many(lines, pending, "work_order")


def check_plan_coverage(
    pending: DataFrame, lines: DataFrame, purchased_items: DataFrame
) -> DataFrame:
    """Report whether each pending plan row yields material requirements, and if not, why.

    `lines` comes from `work_order_lines` and is aggregated per work order before joining the plan.
    """
    purchased_flags = purchased_items.select("item_id", lit(1).alias("is_purchased"))
    counts_by_order = (
        join_on(lines, purchased_flags, "item_id", "left")
        .groupBy("work_order", "mo_no")
        .agg(F.count("*").alias("lines"), F.count("is_purchased").alias("purchased"))
    )
    count_cols = ("bom_line_count", "in_scope_count", "bare_match_count")
    # A work order can be referenced by its full key or by its number alone.
    counts_by_key = (
        counts_by_order.selectExpr(
            "stack(2, work_order, lines, purchased, 0L, mo_no, 0L, 0L, lines) "
            f"AS (work_order, {', '.join(count_cols)})"
        )
        .groupBy("work_order")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    outcome = (
        when(col("in_scope_count") > 0, "covered")
        .when(col("bom_line_count") > 0, "out_of_scope")
        .when(col("bare_match_count") > 0, "bare_number")
        .otherwise("no_bom")
    )
    return (
        join_on(pending, counts_by_key, "work_order", "left")
        .fillna(0, list(count_cols))
        .select(
            "plan_row_id",
            "work_order",
            "planned_start",
            *count_cols,
            outcome.alias("outcome"),
        )
    )


def build_master_bom(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a master BOM per product: every material issued and its maximum quantity on one line.

    Rows are sorted by product and item name. `source_orders` is a comma-separated list of all the
    product's work orders, in export order.
    """
    material_cols = ["product_name", "item_name", "item_id", "spec", "warehouse"]
    max_issued = (
        _with_product_name(lines, orders)
        .groupBy(*material_cols)
        .agg(F.max(coalesce("issued_qty", lit(0.0))).alias("max_issued_qty"))
        .dropna(subset=material_cols)
    )
    sorted_orders = sort_array(collect_list(struct("first_row_id", "mo_no")))
    source_orders = (
        orders.filter("product_name IS NOT NULL")
        .groupBy("product_name", "mo_no")
        .agg(F.min("row_id").alias("first_row_id"))
        .groupBy("product_name")
        .agg(array_join(sorted_orders["mo_no"], ", ").alias("source_orders"))
    )
    return sort_and_join(max_issued, "product_name", material_cols[1:], source_orders)


def summarize_process_materials(plan: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate required quantities by process and material across the entire plan."""
    steps = plan.select("work_order", "process_name").dropna().distinct()
    requirements = (
        _with_work_order_key(lines)
        .filter("item_id IS NOT NULL")
        .groupBy("work_order", "item_id")
        .agg(expr("coalesce(sum(required_qty), 0) AS need"))
    )
    return (
        join_on(requirements, steps, "work_order")
        .groupBy("process_name", "item_id")
        .agg(
            F.count("*").alias("work_order_count"),
            F.round(F.sum("need"), 6).alias("total_need"),
            F.round(F.max("need"), 6).alias("max_need"),
        )
    )


def material_uses(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the BOM lines that have an item and a known work order, with that order's product."""
    usage_df = _with_product_name(lines.filter("item_id IS NOT NULL"), orders)
    return usage_df.select(
        "row_id", *WORK_ORDER_KEY, "product_name", "item_id", "item_name"
    )


def where_used(usage_df: DataFrame) -> DataFrame:
    """Return each material's first non-null name and its name, line, work order and product counts."""
    named_row_id = when(col("item_name").isNotNull(), col("row_id"))
    name_stats = (
        usage_df.groupBy("item_id", "item_name")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("line_count"))
        .groupBy("item_id")
        .agg(
            min_by("item_name", named_row_id).alias("item_name"),
            F.count("item_name").alias("name_count"),
            F.sum("line_count").alias("line_count"),
        )
    )
    usage_counts = (
        usage_df.select("item_id", "product_name", *WORK_ORDER_KEY)
        .distinct()
        .groupBy("item_id")
        .agg(
            F.count("*").alias("work_order_count"),
            count_distinct("product_name").alias("product_count"),
        )
    )
    return name_stats.join(usage_counts, "item_id")


def work_order_materials(usage_df: DataFrame) -> DataFrame:
    """Return the distinct (work order, material) pairs."""
    return usage_df.select(*WORK_ORDER_KEY, "item_id").distinct()


def build_warehouse_sketches(lines: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Compute the line count and theta sketches of work orders and items for each warehouse.

    A sketch retains the 2 ** `log2_entries` smallest hashes, so row order and duplicates don't
    affect it. It is exact up to that many values; beyond that, the default has about 0.8% error.
    """
    return (
        lines.dropna(subset=[*WORK_ORDER_KEY, "item_id", "warehouse"])
        .groupBy("warehouse")
        .agg(
            F.count("*").alias("line_count"),
            theta_sketch_agg(xxhash64(*WORK_ORDER_KEY), log2_entries).alias(
                "work_orders"
            ),
            theta_sketch_agg(xxhash64("item_id"), log2_entries).alias("items"),
        )
    )


def estimate_warehouse_usage(sketches: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Merge `build_warehouse_sketches` output from one or more exports into distinct count estimates.

    The result has one row per warehouse and always includes a grand total row, flagged `is_total`.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, log2_entries))

    agg_exprs = [
        expr("coalesce(sum(line_count), 0) AS line_count"),
        estimate_distinct("work_orders").alias("work_order_estimate"),
        estimate_distinct("items").alias("item_estimate"),
    ]
    per_warehouse = (
        sketches.groupBy("warehouse")
        .agg(*agg_exprs)
        .selectExpr("false AS is_total", "*")
    )
    total = sketches.agg(*agg_exprs).selectExpr(
        "true AS is_total", "'ALL' AS warehouse", "*"
    )
    return per_warehouse.unionByName(total)
