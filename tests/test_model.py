"""Tests for the trained model's holdout accuracy and the queries that depend on it.

Each query trains its own model, so agreement between queries also shows that training is
reproducible.
"""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from leadwise.model import features
from leadwise.model.training import LeadTimeModel
from leadwise.plans.datasets import DEFAULT_RUN_DATE
from leadwise.plans.forecasting import jobs, queries
from leadwise.plans.ordering.jobs import forecast_open_orders
from leadwise.settings import Boosting
from leadwise.sources.erp import ErpExport
from leadwise.sources.store import Store
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def trained(spark, small_dir) -> Store:
    store = Store.temporary(spark)
    queries.train_from_exports(
        ErpExport(spark, small_dir), store, Boosting.configured()
    )
    return store


def predict_lead_times(spark, trained, pdf, quantity_col):
    """Return the saved model's predicted lead time for each row of a pandas DataFrame."""
    orders_pdf = pdf[["item_id", "item_name", "spec", quantity_col]].assign(
        at=range(len(pdf))
    )
    scored_df = jobs.load_saved_lead_times(trained).attach(
        spark.createDataFrame(orders_pdf), quantity_col
    )
    return [
        lead_days
        for _, lead_days in collect_sorted_tuples(scored_df, "at", "lead_days")
    ]


@pytest.mark.parametrize("count", [6, 511, 512])
def test_every_leaf_meets_min_leaf_rows_with_real_rows(trained, count):
    train_df, _, feature_space = jobs.load_training_sets(trained)
    subset_df = train_df.orderBy("row_id").limit(count)
    model = LeadTimeModel.fit(subset_df, feature_space, Boosting(rounds=1))
    leaf_sizes = model.predict(subset_df).toPandas().prediction.value_counts()
    assert leaf_sizes.sum() == count and leaf_sizes.min() >= min(
        count, Boosting.min_leaf_rows
    )


def test_model_is_independent_of_parallelism_and_partitioning(trained, monkeypatch):
    train_df, test_df, feature_space = jobs.load_training_sets(trained)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    retrained_model = LeadTimeModel.fit(
        train_df.repartition(5), feature_space, Boosting.configured()
    )
    assert collect_sorted_tuples(
        retrained_model.predict(test_df)
    ) == collect_sorted_tuples(jobs.load_saved_model(trained).predict(test_df))


def test_boosting_uses_default_rounds_without_env_override(monkeypatch):
    monkeypatch.delenv("LEADWISE_ROUNDS")
    assert Boosting.configured() == Boosting(rounds=1000)
