"""Filter receipt facts to those that are representative of an item's delivery performance.

Cleaning has five stages, each applied to the rows that passed the previous one:

0. base: the delay and item name are not null; parentheses are stripped from the name
1. scope: the item is a purchased item
2. cap: the promised lead time is within the cap, which excludes blanket orders
3. support: the item name has enough receipts to compute statistics
4. iqr: the delay is not an outlier for its item name
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    when,
)

from leadwise.functions.labels import PARENTHESES, clean_name
from leadwise.operators.joins import hot_values, join_on, with_hot_values
from leadwise.operators.purchasing import filter_purchased_items
from leadwise.operators.quantiles import (
    QUARTILES,
    day_quantiles,
    tukey_fences,
    value_counts,
)
from leadwise.operators.summaries import aggregate_summaries
from leadwise.settings import CleaningRules

STAGES = ("base", "scope", "cap", "support", "iqr")
BASE, SCOPE, CAP, SUPPORT, IQR = range(len(STAGES))

CLEAN_COLUMNS = [
    "row_id",
    "item_id",
    "item_name",
    "spec",
    "order_qty",
    "order_date",
    "document_date",
    "receipt_date",
    "lead_days",
    "promised_days",
    "delay_days",
]
REMOVED_COLUMNS = [
    "row_id",
    "item_id",
    "item_name",
    "order_date",
    "receipt_date",
    "lead_days",
    "promised_days",
    "delay_days",
    "reason",
]

# Tying the name check to the delay prevents predicate pushdown to the scan, where every name would
# be cleaned a second time to filter out very few rows.
_IS_MEASURED_SQL = (
    "delay_days IS NOT NULL AND nvl2(delay_days, item_name, NULL) IS NOT NULL"
)

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def _within_cap(rules: CleaningRules) -> Column:
    return col("promised_days") <= rules.max_promised_days


def _with_clean_names(facts: DataFrame) -> DataFrame:
    strip_parens = str.maketrans("", "", PARENTHESES)
    hot_names = [
        name.translate(strip_parens).strip()
        for name in hot_values(facts, "item_name")
        if name
    ]
    cleaned_df = facts.withColumn("item_name", clean_name(col("item_name")))
    return with_hot_values(cleaned_df, {"item_name": hot_names})


def filter_eligible_receipts(
    facts: DataFrame, purchased_items: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the facts that pass the three row-level stages (base, scope and cap).

    `facts` may be a streaming DataFrame.
    """
    # Filter with a generator, which Spark doesn't inline. Otherwise it would copy the day count
    # expressions into every predicate, and the joins' code would exceed the JVM's 8 KB JIT limit.
    pass_marker = when(expr(_IS_MEASURED_SQL) & _within_cap(rules), array(lit(True)))
    filtered_df = facts.withColumn("_passes", explode(pass_marker)).drop("_passes")
    return _with_clean_names(filter_purchased_items(filtered_df, purchased_items))


def with_last_passed_stage(
    facts: DataFrame, purchased_items: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Add `last_stage` to every fact: the last row-level stage it passes, or -1 if none."""
    purchased_flags = purchased_items.select("item_id", lit(True).alias("_purchased"))
    last_stage = (
        when(~expr(_IS_MEASURED_SQL), BASE - 1)
        .when(col("_purchased").isNull(), BASE)
        .when(_within_cap(rules), CAP)
        .otherwise(SCOPE)
    )
    checked_df = join_on(facts, purchased_flags, "item_id", "left").withColumn(
        "last_stage", last_stage
    )
    return _with_clean_names(checked_df.drop("_purchased"))


def apply_statistical_checks(receipts: DataFrame, rules: CleaningRules) -> DataFrame:
    """Run the support and IQR stages, setting `last_stage` to the last stage each row passes.

    `receipts` comes from `filter_eligible_receipts` or `with_last_passed_stage` and is read twice.
    Quartiles are computed from counts per name and delay, so no task handles all receipts of a name.
    """
    if "last_stage" not in receipts.columns:
        receipts = receipts.withColumn("last_stage", lit(CAP))
    stage = col("last_stage")
    delay = col("delay_days")
    counts = value_counts(receipts.filter(stage == CAP), "item_name", "delay_days")
    fences = day_quantiles(counts, "item_name", QUARTILES).withColumns(
        tukey_fences(rules.fence_factor)
    )
    is_inlier = delay.between(col("low_fence"), col("high_fence"))
    last_stage = (
        when((stage < CAP) | (col("row_count") < rules.min_receipts), stage)
        .when(is_inlier | (F.abs(delay) <= rules.tolerated_delay_days), IQR)
        .otherwise(SUPPORT)
    )
    return (
        join_on(receipts, fences, "item_name", "left")
        .withColumn("last_stage", last_stage)
        .select(receipts.columns)
    )


def kept(checked_df: DataFrame) -> DataFrame:
    """Return the clean receipts, which pass every stage."""
    return checked_df.filter(col("last_stage") == IQR).drop("last_stage")


def get_removed_receipts(checked_df: DataFrame) -> DataFrame:
    """Return the receipts removed by a statistical stage, with the stage name as `reason`."""
    stage = col("last_stage")
    reason = when(stage == CAP, STAGES[SUPPORT]).otherwise(STAGES[IQR])
    return (
        checked_df.filter(stage.isin(CAP, SUPPORT))
        .withColumn("reason", reason)
        .drop("last_stage")
    )


def stage_pass_counts() -> list[Column]:
    """Return aggregate expressions for the total fact count and the count passing each stage."""
    pass_counts = [
        count_if(col("last_stage") >= i).alias(name) for i, name in enumerate(STAGES)
    ]
    return [count("*").alias("facts"), *pass_counts]


def build_cleaning_funnel(checked_df: DataFrame) -> DataFrame:
    """Count each stage's input and output rows, and the distinct items and names remaining.

    An item or name remains as long as any of its rows does, so only its maximum stage is needed,
    and all distinct counts can be computed in a single pass.
    """
    grouping_sets = [["item_id"], ["item_name"], ["last_stage"]]
    max_stages = (
        checked_df.withColumn("reached", col("last_stage"))
        .groupingSets(grouping_sets, "item_id", "item_name", "last_stage")
        .agg(F.max("reached").alias("reached"), count("*").alias("row_count"))
    )

    def count_rows_passing(stage_no: int) -> Column:
        return expr(
            f"coalesce(sum(row_count) FILTER (WHERE last_stage >= {stage_no}), 0)"
        )

    def count_distinct_passing(column: str, stage_no: int) -> Column:
        return expr(f"count({column}) FILTER (WHERE reached >= {stage_no})")

    return aggregate_summaries(
        max_stages,
        (
            {
                "stage_no": stage_no,
                "stage": stage,
                "rows_in": count_rows_passing(stage_no - 1),
                "rows_out": count_rows_passing(stage_no),
                "item_count": count_distinct_passing("item_id", stage_no),
                "name_count": count_distinct_passing("item_name", stage_no),
            }
            for stage_no, stage in enumerate(STAGES)
        ),
    )


def risk_by_stage(checked_df: DataFrame) -> DataFrame:
    """Compute the delay mean and stddev per name after each stage, for names with two or more rows."""
    stages = explode(sequence(lit(BASE), "last_stage")).alias("stage_no")
    return (
        checked_df.filter(col("last_stage") >= BASE)
        .select(stages, "item_name", "delay_days")
        .groupBy("stage_no", "item_name")
        .agg(
            count("*").alias("receipt_count"),
            avg("delay_days").alias("delay_mean"),
            stddev_samp("delay_days").alias("delay_std"),
        )
        .filter("receipt_count >= 2")
    )


def approximate_fences(eligible_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Estimate delay quartiles and Tukey fences per name, in one pass with bounded memory."""
    estimates = percentile_approx(
        "delay_days", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    quartiles = [
        col("estimates")[index].cast("double").alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return (
        eligible_df.groupBy("item_name")
        .agg(count("*").alias("receipt_count"), estimates.alias("estimates"))
        .filter(col("receipt_count") >= rules.min_receipts)
        .select("item_name", "receipt_count", *quartiles)
        .withColumns(tukey_fences(rules.fence_factor))
    )
