"""Data quality checks for missing and invalid values in raw exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StringType

from leadwise.functions import values
from leadwise.operators.summaries import aggregate_summaries


def audit_values(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Count the missing and invalid values in each column except `row_id`."""
    fields = [field for field in raw_df.schema if field.name != "row_id"]
    flags = []
    for field in fields:
        read_value = values.text if field.dataType == StringType() else col
        flags.append(isnull(read_value(field.name)).alias(f"{field.name}_missing"))
        flags.append(
            isnull(values.reader_for(field)(field.name)).alias(f"{field.name}_null")
        )
    return aggregate_summaries(
        raw_df.select(flags),
        (
            {
                "table_name": table_name,
                "column_name": field.name,
                "row_count": expr("count(*)"),
                "missing_count": expr(f"count_if({field.name}_missing)"),
                "invalid_count": expr(
                    f"count_if({field.name}_null AND NOT {field.name}_missing)"
                ),
                "is_empty": expr(f"count_if({field.name}_missing) = count(*)"),
            }
            for field in fields
        ),
    )


def find_oversized_quantities(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return the typed rows whose quantity in `column` would overflow `values.whole_units`."""
    quantity = col(column)
    return df.filter(quantity.isNotNull() & quantity.try_cast("long").isNull()).select(
        lit(table_name).alias("table_name"),
        "row_id",
        "item_id",
        lit(column).alias("column_name"),
        quantity.alias("quantity"),
    )
