"""Test that day counts are checked only once per row, so the receipt joins keep using codegen."""

from leadwise.plans import datasets
from leadwise.sources.erp import ErpExport
from tests.test_query_plans import physical_plan


def test_datediff_is_not_inlined_into_filter_or_join_conditions(spark, small_dir):
    plan = physical_plan(datasets.load_eligible_receipts(ErpExport(spark, small_dir)))
    conditions = [
        line for line in plan.splitlines() if "ondition" in line.partition(":")[0]
    ]
    assert conditions
    assert not [line for line in conditions if "datediff" in line]
