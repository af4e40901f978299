"""Tests for the end-to-end planning pipeline, resuming after failure, and the CLI."""

import pytest

from leadwise import cli
from leadwise.plans.datasets import DEFAULT_RUN_DATE
from leadwise.plans.ordering import queries
from leadwise.settings import Boosting
from leadwise.sources.store import Store

BOOSTING = Boosting(rounds=2)


class SimulatedCrash(Exception):
    """Raised to simulate a machine failure."""


def simulate_crash(*_):
    raise SimulatedCrash


def save_partially_and_crash(model, folder):
    model.trees.save(f"{folder}/trees")
    raise SimulatedCrash


def version_counts(store: Store) -> dict[str, int]:
    return {name: len(list(store.versions(name))) for name in store.root.names()}


def test_cli_logs_error_and_exits_nonzero_on_missing_input(spark, tmp_path, caplog):
    assert cli.main(["train", "--output", str(tmp_path)]) == 1
    assert "training_set, feature_space not found" in caplog.text
