"""Test histogram subtraction: only the smaller of two large sibling nodes is aggregated."""

import numpy as np
import pytest

from leadwise.model import boosting, histograms
from tests.test_boosting import (
    SETTINGS,
    fit,
    fit_with_mllib,
    make_noisy_rows,
    flatten_tree_params,
)


def test_histogram_subtraction_aggregates_fewer_rows_without_changing_trees(
    spark, monkeypatch
):
    def per_node_spy(blocks, **kwargs):
        for node, histogram in original_per_node(blocks, **kwargs):
            rows_aggregated.add(int(histogram[0, 0].sum()))
            yield node, histogram

    original_per_node = histograms.per_node
    rows_aggregated = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(histograms, "per_node", per_node_spy)
    monkeypatch.setattr(boosting, "ROWS_WORTH_DERIVING", 100, raising=False)
    train_df = make_noisy_rows(spark, 8_000)
    assert flatten_tree_params(fit(train_df)) == pytest.approx(
        flatten_tree_params(fit_with_mllib(train_df)), abs=1e-10
    )
    assert (
        0
        < rows_aggregated.value
        <= 8_000 * SETTINGS.rounds * (1 + (SETTINGS.max_depth - 1) / 2)
    )


def test_subtract_histogram_leaves_no_rounding_error_in_empty_bins():
    parent = np.array([[[2, 3]], [[0.1 + 0.2, 4]], [[0.05, 6]]])
    child = np.array([[[2, 1]], [[0.3, 1]], [[0.05, 1]]])
    assert histograms.subtract_histogram(parent, child).tolist() == [
        [[0, 2]],
        [[0, 3]],
        [[0, 5]],
    ]
