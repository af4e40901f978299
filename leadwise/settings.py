"""Business rules and model settings, with their default values."""

import os
from dataclasses import dataclass, replace
from datetime import date, timedelta

# Item code prefixes included in the analysis (case-insensitive).
ITEM_PREFIXES = ("M0", "M2", "E", "K")


@dataclass(frozen=True)
class CleaningRules:
    """Rules for selecting the receipts used to measure supplier delivery performance."""

    prefixes: tuple[str, ...] = ITEM_PREFIXES
    # Longer promised lead times indicate blanket orders, which don't reflect actual lead time.
    max_promised_days: int = 90
    min_receipts: int = 3
    # Delays more than this many interquartile ranges outside the quartiles are outliers ...
    fence_factor: float = 1.5
    # ... unless the absolute delay is at most this many days.
    tolerated_delay_days: int = 15


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of the gradient-boosted regression trees that predict lead time."""

    rounds: int = 1000
    max_depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    # MLlib doesn't regularize leaf values, so prevent a single outlier from forming its own leaf.
    min_leaf_rows: int = 10

    @classmethod
    def configured(cls) -> "Boosting":
        """Return the defaults, with `rounds` from the `LEADWISE_ROUNDS` env variable if set."""
        return cls(rounds=int(os.environ.get("LEADWISE_ROUNDS", cls.rounds)))


@dataclass(frozen=True)
class ReviewCycle:
    """One purchasing review: orders placed on `run_date` cover the next `review_days` days.

    Later requirements, up to `horizon_days` ahead, are tracked but deferred to later reviews.
    """

    run_date: date
    review_days: int = 30
    horizon_days: int = 90

    def __post_init__(self):
        if self.review_days < 1 or self.horizon_days < 1:
            raise ValueError("review_days and horizon_days must be positive")

    @property
    def review_end(self) -> date:
        return self.run_date + timedelta(min(self.review_days, self.horizon_days))

    @property
    def horizon_end(self) -> date:
        return self.run_date + timedelta(self.horizon_days)

    def through_horizon(self) -> list["ReviewCycle"]:
        """Return this review cycle and all subsequent cycles within the planning horizon."""
        return [
            replace(
                self,
                run_date=self.run_date + timedelta(elapsed),
                horizon_days=self.horizon_days - elapsed,
            )
            for elapsed in range(0, self.horizon_days, self.review_days)
        ]
