"""Tests for receipt facts, reconciliation, cleaning and the purchasing dashboard."""

import csv
import logging
import math
import random
from datetime import date
from pathlib import Path

import pytest
from leadwise.operators import cleaning
from leadwise.operators.summaries import TopNSpec, build_top_n_lists
from leadwise.plans.purchasing import queries
from leadwise.session import create_local_df
from leadwise.settings import CleaningRules
from tests.support import collect_by_key, collect_sorted_tuples, write_export

ORDER = {"po_type": "3301", "po_no": "007"}
RECEIPT = {"receipt_type": "3401", "receipt_no": "1"}


@pytest.fixture
def export(tmp_path) -> str:
    """Write an export with an order placed Fri 2024-01-05, due Wed 01-10 and received Mon 01-15."""
    return write_export(
        tmp_path / "export",
        po_headers=[
            {**ORDER, "order_date": "20230101"},
            {**ORDER, "order_date": "20240105.0"},
        ],
        po_lines=[
            {
                **ORDER,
                "po_seq": "0001",
                "due_date": "20240110",
                "confirmed_date": "2024/1/20",
            },
            {
                "po_type": "3301",
                "po_no": "no header",
                "po_seq": "0001",
                "due_date": "20240110",
            },
        ],
        receipt_headers=[{**RECEIPT, "receipt_date": "20240115"}] * 2,
        receipt_lines=[
            {**RECEIPT, **ORDER, "po_seq": "0001.0", "item_id": "E2"},
            {**RECEIPT, **ORDER, "po_seq": "1", "item_id": "E1"},
            {**RECEIPT, "po_type": "3301", "po_no": "no header", "po_seq": "0001"},
            {**ORDER, "po_seq": "0001", "inspection_date": "20240108"},
        ],
    )


def read_csv_rows(store, name: str) -> list[dict]:
    files = sorted(Path(store.current(name).path).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8-sig").splitlines())
    ]


def test_tolerated_delays_are_never_outliers_and_min_support_is_checked_once(spark):
    delays_by_name = {
        "15": [0, 0, 0, 0, 15],
        "16": [0, 0, 0, 0, -16],
        "wide": [20, 40, 90],
        "rare": [0, 0],
    }
    rows = [
        (name, delay) for name, delays in delays_by_name.items() for delay in delays
    ]
    receipts_df = create_local_df(spark, rows, "item_name string, delay_days int")
    removed_df = cleaning.get_removed_receipts(
        cleaning.apply_statistical_checks(receipts_df, CleaningRules())
    )
    assert collect_sorted_tuples(removed_df) == [
        ("16", -16, "iqr"),
        *[("rare", 0, "support")] * 2,
    ]
    strict_rules = CleaningRules(min_receipts=2, tolerated_delay_days=0)
    assert collect_sorted_tuples(
        cleaning.get_removed_receipts(
            cleaning.apply_statistical_checks(receipts_df, strict_rules)
        ),
        "delay_days",
    ) == [(-16,), (15,)]


def test_ranking_breaks_near_ties_by_name_and_puts_nulls_last(spark):
    rows = [("b", 1.0000001), ("a", 1.0), ("Z", None), ("c", 0.0), ("d", -0.0)]
    stats_df = create_local_df(spark, rows, "name string, score double")
    specs = [
        TopNSpec("high", "score", 9),
        TopNSpec("low", "score", 3, lowest_first=True),
    ]
    ranked = collect_sorted_tuples(
        build_top_n_lists(stats_df, specs, "name"), "list_name", "place", "name"
    )
    assert "".join(name for _, _, name in ranked) == "abcdZ" + "cda"


def assert_within_one_percent_of_rank(fences_by_name, delays_by_name):
    assert fences_by_name.keys() == delays_by_name.keys()
    for name, row in fences_by_name.items():
        sorted_delays = sorted(delays_by_name[name])
        count = len(delays_by_name[name])
        assert row["receipt_count"] == count
        for column, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                sorted_delays[min_rank - 1]
                <= row[column]
                <= sorted_delays[max_rank - 1]
            )
        iqr_margin = 1.5 * (row["q3"] - row["q1"])
        assert (row["low_fence"], row["high_fence"]) == (
            row["q1"] - iqr_margin,
            row["q3"] + iqr_margin,
        )


def test_approximate_quartiles_are_within_tolerance_for_large_group(spark):
    rng = random.Random(3)
    delays_by_name = {
        "huge": [int(rng.gauss(0, 900)) for _ in range(60_000)],
        "small": [5, 1, 9],
    }
    rows = [
        (name, delay)
        for name, delays in {**delays_by_name, "rare": [1]}.items()
        for delay in delays
    ]
    receipts_df = create_local_df(spark, rows, "item_name string, delay_days int")
    fences_df = cleaning.approximate_fences(receipts_df, CleaningRules())
    assert_within_one_percent_of_rank(
        collect_by_key(fences_df, "item_name"), delays_by_name
    )
