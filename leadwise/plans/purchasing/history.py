"""Receipt line history, reconciled across overlapping exports whose lines have no IDs."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from leadwise.errors import InputError, MissingInput
from leadwise.functions.values import parse_columns
from leadwise.operators import cleaning, item_history
from leadwise.operators.corrections import LINE_KEY, classify_line_changes
from leadwise.operators.identity import lasting_id, unmatched_rows
from leadwise.plans import datasets
from leadwise.plans.forecasting.jobs import LOOKUP_TABLE
from leadwise.plans.purchasing.order_book import OrderBook
from leadwise.session import run_concurrently
from leadwise.settings import CleaningRules
from leadwise.sources.csv_files import read_numbered_csv
from leadwise.sources.erp import ErpExport, conform_to_schema
from leadwise.sources.journal import Journal
from leadwise.sources.sampling import with_sampled_hot_values
from leadwise.sources.schemas import TABLES
from leadwise.sources.scratch import materialize, short_lived_scratch
from leadwise.sources.store import Store

log = logging.getLogger(__name__)

LINE_VALUE_COLUMNS = [field.name for field in TABLES["receipt_lines"].fields[1:]]

_LATEST_EXPORT = "latest_export"


@dataclass(frozen=True)
class Coverage:
    """The inspection date range for which an export is a complete snapshot.

    The range is `first` to `last`, inclusive; either end may be unbounded. Lines without a valid
    date are covered if `undated` is true.
    """

    first: date | None = None
    last: date | None = None
    undated: bool = False

    def holds(self) -> Column:
        inspection_date = col("inspection_date")
        in_range = inspection_date.isNotNull()
        in_range &= inspection_date >= self.first if self.first else True
        in_range &= inspection_date <= self.last if self.last else True
        return in_range | inspection_date.isNull() if self.undated else in_range


class ReceiptHistory:
    """A change log of the receipt lines added and withdrawn by each export.

    A load reads the stored lines in its date range and writes only the changes. It is committed
    when it is recorded as the latest export, so an interrupted load can safely be
    retried.
    """

    def __init__(self, store: Store):
        self.store = store.section("receipt_history")
        self._added = Journal(self.store, "added")
        self._withdrawn = Journal(self.store, "withdrawn")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return each line with the `export_no` that added it, its `line_no` and `is_current`.

        Pass `as_of` to read the history as of that export, e.g. to reproduce an old report.
        """
        export_no = self._loaded(as_of)
        lines = with_sampled_hot_values(
            self._added.read(export_no), TABLES["receipt_lines"].links
        )
        withdrawn = self._withdrawn.read(export_no).withColumn("is_current", lit(False))
        return lines.join(withdrawn, LINE_KEY, "left").fillna({"is_current": True})

    def current_lines(self, as_of: int | None = None) -> DataFrame:
        """Return the current lines, with a stable `row_id` that increases in load order."""
        row_id = lasting_id(*map(col, LINE_KEY)).alias("row_id")
        return self.read(as_of).filter("is_current").select(row_id, *LINE_VALUE_COLUMNS)

    def changes(self, export_no: int | None = None) -> DataFrame:
        """Return `corrections.classify_line_changes` for an export (default: the latest)."""
        export_no = self._loaded(export_no)
        withdrawn = self._added.read(export_no).join(
            self._withdrawn.part(export_no), LINE_KEY, "semi"
        )
        change_dfs = self._added.part(export_no), materialize(withdrawn, "withdrawn")
        join_keys = TABLES["receipt_lines"].links
        return classify_line_changes(
            *(with_sampled_hot_values(lines, join_keys) for lines in change_dfs)
        )

    def load_csv(self, path: str, coverage: Coverage) -> tuple[int, int]:
        """Run `load` on one CSV file of any size, or on a folder of files in file name order."""
        with short_lived_scratch(self.store.spark):
            raw_df = read_numbered_csv(self.store.spark, path, "row_id")
            return self.load(
                parse_columns(conform_to_schema(raw_df, "receipt_lines")), coverage
            )

    def load(self, lines: DataFrame, coverage: Coverage) -> tuple[int, int]:
        """Merge an export's typed `lines`, in `row_id` order, into the history for its date range.

        The nth duplicate of a line in the export matches the nth stored duplicate. Unmatched export
        lines are added and unmatched stored lines are withdrawn; both counts are returned. Reloading
        the latest export is a no-op. A line outside `coverage` raises `InputError`, because it could
        be either new or already stored.
        """
        latest = (
            self.store.read_json(_LATEST_EXPORT)
            if self.store.has(_LATEST_EXPORT)
            else {"export_no": 0}
        )
        export_no = latest["export_no"] + 1
        keyed = lines.selectExpr(
            f"{export_no} AS export_no", "row_id AS line_no", *LINE_VALUE_COLUMNS
        )
        export_metrics = Observation()
        diff_metrics = Observation()
        out_of_range = count_if(~coverage.holds()).alias("strays")
        export = materialize(
            keyed.observe(export_metrics, out_of_range, F.count("*").alias("lines")),
            "export",
        )
        if count := export_metrics.get["strays"]:
            raise InputError(f"{count} lines of the export lie outside {coverage}")

        stored = (
            self.read().filter("is_current")
            if export_no > 1
            else export.filter("false")
        )
        unmatched = unmatched_rows(
            export, stored.filter(coverage.holds()), LINE_VALUE_COLUMNS, LINE_KEY
        )
        count_exprs = count_if("is_new").alias("added"), count_if(~col("is_new")).alias(
            "withdrawn"
        )
        unmatched = materialize(
            unmatched.observe(diff_metrics, *count_exprs), "unmatched"
        )
        counts = diff_metrics.get["added"], diff_metrics.get["withdrawn"]
        if any(counts) or latest.get("coverage") != repr(coverage):
            added = export
            if diff_metrics.get["added"] < export_metrics.get["lines"]:
                added = export.join(unmatched.filter("is_new"), LINE_KEY, "semi")
            # Sort by date so the next load can skip data outside its date range.
            added = added.sortWithinPartitions("inspection_date")
            withdrawn = unmatched.filter("NOT is_new").select(LINE_KEY)
            writes = [
                partial(self._added.write, export_no, added),
                partial(self._withdrawn.write, export_no, withdrawn),
            ]
            run_concurrently(self.store.spark, writes)
            self.store.write_json(
                _LATEST_EXPORT, {"export_no": export_no, "coverage": repr(coverage)}
            )
        return counts

    def _loaded(self, export_no: int | None) -> int:
        """Validate and return the number of a committed export (default: the latest)."""
        latest = self.store.read_json(_LATEST_EXPORT)["export_no"]
        if export_no is not None and not 1 <= export_no <= latest:
            raise MissingInput(
                f"export {export_no} is not among the {latest} that were loaded"
            )
        return export_no or latest


def report_corrections(store: Store, export_no: int | None = None) -> DataFrame:
    """Write the changes made by an export (default: the latest) to `receipt_corrections`."""
    with short_lived_scratch(store.spark):
        return store.write(
            "receipt_corrections", ReceiptHistory(store).changes(export_no)
        )


def sync_receipt_export(
    path: str,
    coverage: Coverage,
    erp: ErpExport,
    store: Store,
    rules: CleaningRules = CleaningRules(),
    order_book: OrderBook | None = None,
) -> DataFrame:
    """Load a CSV export of receipt lines, rebuild the item lookup, and return the full history.

    `path` is one file of any size, or a folder of files read in name order. Items come from `erp`,
    as do headers and orders unless a stored `order_book` is given.
    """
    erp.require(
        "item_master",
        *([] if order_book else ["receipt_headers", "po_headers", "po_lines"]),
    )
    history = ReceiptHistory(store)
    counts = history.load_csv(path, coverage)
    log.info("the export adds %d receipt lines and withdraws %d", *counts)
    with short_lived_scratch(store.spark):
        lines, purchased = datasets.prefilter_purchased_lines(
            history.current_lines(), erp, rules
        )
        facts = order_book.facts(lines) if order_book else datasets.facts(erp, lines)
        eligible = cleaning.filter_eligible_receipts(facts, purchased, rules)
        clean = cleaning.kept(
            datasets.materialize_and_check_receipts(
                eligible, item_history.HISTORY_COLUMNS, rules
            )
        )
        store.write(
            LOOKUP_TABLE,
            item_history.compute_item_lookup(materialize(clean, "history")),
        )
    return history.read()
