"""Run one job from the command line: `leadwise <command> --input EXPORTS --output STORE`."""

import argparse
import dataclasses
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from leadwise.errors import CheckFailed, InputError, MissingInput
from leadwise.functions.values import parse_columns
from leadwise.model.experiments import settings_grid
from leadwise.model.features import DEFAULT_GROUPS, FEATURE_GROUPS
from leadwise.operators.joins import join_on
from leadwise.plans import datasets
from leadwise.plans.forecasting import jobs as forecasting
from leadwise.plans.forecasting import upkeep
from leadwise.plans.intake import jobs as intake
from leadwise.plans.materials import jobs as materials
from leadwise.plans.ordering import jobs as ordering
from leadwise.plans.ordering.planning import run_planning
from leadwise.plans.ordering.reports import rebuild_reports
from leadwise.plans.production import jobs as production
from leadwise.plans.purchasing import jobs as purchasing
from leadwise.plans.purchasing.history import (
    Coverage,
    report_corrections,
    sync_receipt_export,
)
from leadwise.plans.purchasing.order_book import OrderBook
from leadwise.session import build_session
from leadwise.settings import Boosting, CleaningRules, ReviewCycle
from leadwise.sources.catalog import CatalogDatabase
from leadwise.sources.csv_files import read_csv_text
from leadwise.sources.database import Database
from leadwise.sources.erp import ErpExport
from leadwise.sources.store import Store
from leadwise.sources.workbooks import read_upload_folder
from leadwise.streaming import order_lines, receipts, shop_floor
from leadwise.streaming.feed import Feed

log = logging.getLogger(__name__)

SUBJECTS = (
    "intake",
    "purchasing",
    "production",
    "materials",
    "forecasting",
    "ordering",
)

# Streams that read lookup data from the exports; `order-lines` needs only its feed.
STREAMS = {
    "facts": receipts.append_facts,
    "delay-stats": receipts.track_delay_stats,
    "monthly-status": receipts.track_monthly_status,
    "lead-averages": receipts.track_lead_averages,
    "delay-causes": shop_floor.track_delay_causes,
    "shortages": shop_floor.track_shortages,
}

CliOption = tuple[str, dict]

RULE_OPTIONS: list[CliOption] = [
    ("--prefixes", {"nargs": "+", "help": "item code families to analyse"}),
    ("--max-promised-days", {"type": int}),
    ("--min-receipts", {"type": int}),
    ("--fence-factor", {"type": float}),
    ("--tolerated-delay-days", {"type": int}),
]
BOOSTING_OPTIONS: list[CliOption] = [
    ("--rounds", {"type": int, "help": "boosting rounds"}),
    ("--max-depth", {"type": int}),
    ("--learning-rate", {"type": float}),
]
CYCLE_OPTIONS: list[CliOption] = [
    (
        "--run-date",
        {"type": date.fromisoformat, "required": True, "help": "YYYY-MM-DD"},
    ),
    ("--review-days", {"type": int}),
    ("--horizon-days", {"type": int}),
]
JDBC_OPTIONS: list[CliOption] = [
    ("--jdbc-url", {}),
    ("--jdbc-option", {"action": "append", "default": [], "metavar": "KEY=VALUE"}),
]
UPLOAD_OPTIONS: list[CliOption] = [
    ("--uploads", {"help": "read files from this folder, not from a table"})
]
ORDER_BOOK_OPTION: CliOption = (
    "--order-book",
    {
        "action": "store_true",
        "help": "take headers and orders from the stored order book",
    },
)
FROM_EXTRACT_OPTION: CliOption = (
    "--from-extract",
    {"action": "store_true", "help": "read the ERP's tables from the stored extract"},
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions taking `(spark, data_dir)` in each subject's `queries` module."""
    queries = {}
    for subject in SUBJECTS:
        module = importlib.import_module(f"leadwise.plans.{subject}.queries")
        for name, query_fn in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(query_fn).parameters)
            if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = query_fn
    return queries


def _parse_key_values(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.partition("=")[::2] for assignment in assignments)


@dataclass(frozen=True)
class Run:
    """Builds the sources, store and settings that jobs need from the parsed CLI arguments."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def erp(self) -> ErpExport:
        if not self.args.from_extract:
            return self.exports
        planner_exports = self.exports if self.args.input else None
        return intake.open_extract(
            self.store, *datasets.ERP_TABLES, planners=planner_exports
        )

    def book(self, loosely: bool = False) -> OrderBook | None:
        return OrderBook.read(self.store, loosely) if self.args.order_book else None

    @property
    def exports(self) -> ErpExport:
        if self.args.input is None:
            raise MissingInput(f"{self.args.command} needs --input")
        return ErpExport(self.spark, self.args.input)

    @property
    def store(self) -> Store:
        return Store(self.spark, self.args.output)

    @property
    def database(self) -> Database:
        if self.args.jdbc_url is None:
            raise MissingInput(f"{self.args.command} needs --jdbc-url")
        return Database(
            self.spark, self.args.jdbc_url, _parse_key_values(self.args.jdbc_option)
        )

    @property
    def open_table(self) -> intake.TableOpener | None:
        return (
            partial(intake.database_table, self.database)
            if self.args.jdbc_url
            else None
        )

    @property
    def files(self) -> DataFrame:
        if self.args.uploads:
            return read_upload_folder(self.spark, self.args.uploads)
        return self.exports.raw("workbook_files")

    @property
    def rules(self) -> CleaningRules:
        return self._settings(CleaningRules)

    @property
    def boosting(self) -> Boosting:
        return self._settings(Boosting, rounds=Boosting.configured().rounds)

    @property
    def cycle(self) -> ReviewCycle:
        return self._settings(ReviewCycle)

    def _settings(self, settings_cls: type, **defaults):
        """Build a settings dataclass, overriding its defaults with CLI options of the same name."""
        cli_values = {
            field.name: getattr(self.args, field.name, None)
            for field in dataclasses.fields(settings_cls)
        }
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in cli_values.items()
            if value is not None
        }
        return settings_cls(**defaults | overrides)


COMMANDS: dict[str, tuple[Callable[[Run], object], Sequence[CliOption]]] = {}


def command(*options: CliOption) -> Callable:
    """Register a function as a subcommand with the same name, using its docstring as help text."""

    def register(handler: Callable[[Run], object]) -> Callable[[Run], object]:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command(
    *CYCLE_OPTIONS,
    *BOOSTING_OPTIONS,
    *RULE_OPTIONS,
    ("--restart", {"action": "store_true"}),
)
def plan(run: Run) -> None:
    """Run or resume the full pipeline, from the exports to the master report."""
    run_planning(
        run.erp, run.store, run.cycle, run.boosting, run.rules, run.args.restart
    )


@command(
    *JDBC_OPTIONS,
    ("--sheets", {"nargs": "+", "default": (), "help": "refresh only these"}),
)
def extract(run: Run) -> None:
    """Extract the tables listed in the data dictionary from the exports or the ERP database."""
    intake.extract_erp_tables(run.exports, run.store, run.open_table, run.args.sheets)


@command(*CYCLE_OPTIONS, *RULE_OPTIONS)
def reports(run: Run) -> None:
    """Rebuild the purchasing, shortage and ordering reports that do not require a model."""
    rebuild_reports(run.erp, run.store, run.cycle, run.rules)


@command(*JDBC_OPTIONS, ("tables", {"nargs": "+", "metavar": "TABLE[=SPLIT_COLUMN]"}))
def copy_database(run: Run) -> None:
    """Copy database tables using parallel reads partitioned on a numeric or date column."""
    tables = {
        table: column or None
        for table, column in _parse_key_values(run.args.tables).items()
    }
    intake.copy_database_tables(run.database, tables, run.store)


@command(*UPLOAD_OPTIONS, ("--sheet", {}), ("--keyword", {}))
def ingest_workbooks(run: Run) -> None:
    """Ingest uploaded workbooks into a single table of cells."""
    intake.ingest_workbooks(run.files, run.store, run.args.sheet, run.args.keyword)


@command(*UPLOAD_OPTIONS)
def load_sheets(run: Run) -> None:
    """Load production plans and progress reports from the uploaded files."""
    intake.load_plan_sheets(run.files, run.store)
    intake.load_progress_sheets(run.files, run.store)


@command(("--loosely", {"action": "store_true"}), ("--buckets", {"type": int}))
def order_book(run: Run) -> None:
    """Write current headers and orders as bucketed tables; use --loosely for reconciliation."""
    OrderBook.write(run.erp, run.store, run.args.loosely, run.args.buckets)


@command(ORDER_BOOK_OPTION)
def facts(run: Run) -> None:
    """Build the receipt fact table by comparing each receipt with its purchase order."""
    purchasing.build_receipt_facts(run.erp, run.store, run.book())


@command(*JDBC_OPTIONS)
def extract_facts(run: Run) -> None:
    """Extract only the purchasing tables and build the receipt facts from that extract."""
    purchasing.build_facts_from_extract(run.store, run.exports, run.open_table)


@command(ORDER_BOOK_OPTION)
def reconcile(run: Run) -> None:
    """Match receipts to orders using leniently parsed join keys."""
    purchasing.reconcile_receipts(run.erp, run.store, run.book(loosely=True))


@command(
    *RULE_OPTIONS,
    ORDER_BOOK_OPTION,
    ("export", {"help": "a CSV file of receipt lines, or a folder of them"}),
    (
        "--first-day",
        {"type": date.fromisoformat, "help": "the first inspection date it covers"},
    ),
    ("--last-day", {"type": date.fromisoformat, "help": "the last one"}),
    (
        "--undated",
        {"action": "store_true", "help": "it covers the lines without a date"},
    ),
)
def sync_receipts(run: Run) -> None:
    """Sync the receipt history and the item lookup with an export that has no row ids."""
    coverage = Coverage(run.args.first_day, run.args.last_day, run.args.undated)
    sync_receipt_export(
        run.args.export, coverage, run.erp, run.store, run.rules, run.book()
    )


@command(
    ("--export-no", {"type": int, "help": "an earlier export instead of the latest"})
)
def receipt_corrections(run: Run) -> None:
    """List the receipt lines that a synced export inserted, updated or deleted."""
    report_corrections(run.store, run.args.export_no)


@command(*RULE_OPTIONS)
def clean(run: Run) -> None:
    """Clean the stored receipt facts and aggregate them by item name."""
    purchasing.clean_receipts(
        run.store.read("receipt_facts"), run.erp, run.store, run.rules
    )


@command(
    ("--year", {"type": int, "required": True, "help": "the year to show on its own"})
)
def delivery_risk(run: Run) -> None:
    """Write the purchasing dashboard from the stored clean receipts."""
    clean_df = run.store.read("clean_receipts")
    removed_df = run.store.read("removed_receipts")
    purchasing.report_delivery_risk(clean_df, removed_df, run.store, run.args.year)


@command()
def process_delays(run: Run) -> None:
    """Compute production step durations and attribute delays to material or labour."""
    production.attribute_delays(run.erp, run.store)
    production.measure_durations(run.erp, run.store)


@command(*RULE_OPTIONS)
def trace_delays(run: Run) -> None:
    """Trace material-related start delays to overdue deliveries."""
    production.trace_material_delays(run.erp, run.store, run.rules)


@command(*UPLOAD_OPTIONS)
def uploaded_delays(run: Run) -> None:
    """Attribute delays in uploaded progress reports, using each report's own holiday sheet."""
    production.attribute_uploaded_delays(run.files, run.store)


@command()
def bottlenecks(run: Run) -> None:
    """Write the production dashboard."""
    production.report_bottlenecks(run.erp, run.store)


@command()
def product_bom(run: Run) -> None:
    """Derive a master bill of materials per product."""
    materials.build_product_bom(run.erp, run.store)


@command()
def material_lookups(run: Run) -> None:
    """Build the materials-per-process and where-used lookup tables."""
    materials.build_process_materials(run.erp, run.store)
    materials.build_where_used(run.erp, run.store)


@command(*RULE_OPTIONS)
def requirements(run: Run) -> None:
    """Net stock against the material requirements of pending work orders."""
    materials.net_requirements(run.erp, run.store, run.rules)


@command(*UPLOAD_OPTIONS, *RULE_OPTIONS)
def uploaded_requirements(run: Run) -> None:
    """Net stock against the material requirements of uploaded plans."""
    materials.net_uploaded_plans(run.files, run.erp, run.store, run.rules)


@command(
    ("--groups", {"nargs": "+", "choices": FEATURE_GROUPS, "default": DEFAULT_GROUPS})
)
def training_set(run: Run) -> None:
    """Build training and test sets from the stored clean receipts."""
    forecasting.build_training_set(
        run.store.read("clean_receipts"), run.store, run.args.groups
    )


@command(*BOOSTING_OPTIONS, ("--no-evaluation", {"action": "store_true"}))
def train(run: Run) -> None:
    """Train the lead-time model on the stored training set, save it and evaluate it."""
    forecasting.train_model(
        run.store, run.boosting, evaluate=not run.args.no_evaluation
    )


@command(*RULE_OPTIONS, ("--grace-days", {"type": int, "default": 1}))
def recall(run: Run) -> None:
    """Measure the saved model's recall on late and on-time deliveries."""
    forecasting.measure_recall(run.erp, run.store, run.args.grace_days, run.rules)


@command(*BOOSTING_OPTIONS)
def compare_models(run: Run) -> None:
    """Compare the boosted trees with other regressors on the stored datasets."""
    forecasting.compare_models(run.store, run.boosting)


@command(*BOOSTING_OPTIONS)
def cross_validate(run: Run) -> None:
    """Cross-validate the model on the full stored dataset."""
    forecasting.cross_validate(run.store, run.boosting)


@command(*BOOSTING_OPTIONS)
def ablate(run: Run) -> None:
    """Measure each feature group's contribution by training without it."""
    forecasting.ablate_groups(run.store, run.boosting)


@command(
    ("--depths", {"nargs": "+", "type": int, "default": [4, 6, 8]}),
    ("--learning-rates", {"nargs": "+", "type": float, "default": [0.025, 0.05, 0.1]}),
    ("--rounds", {"nargs": "+", "type": int, "default": [100, 300, 1000]}),
)
def search_settings(run: Run) -> None:
    """Run a grid search over the given boosting hyperparameters, ranked by validation error."""
    grid = settings_grid(run.args.depths, run.args.learning_rates, run.args.rounds)
    forecasting.search_settings(run.store.read("clean_receipts"), run.store, grid)


@command(*BOOSTING_OPTIONS, ("cutoffs", {"nargs": "+", "type": date.fromisoformat}))
def retrain(run: Run) -> None:
    """Train a model version for each cutoff date and backtest it on subsequent orders."""
    history_df = run.store.read("clean_receipts")
    upkeep.retrain_periodically(history_df, run.store, run.args.cutoffs, run.boosting)


@command(*RULE_OPTIONS)
def lookup(run: Run) -> None:
    """Build the item lookup from the stored clean receipts."""
    forecasting.build_item_lookup(
        run.store.read("clean_receipts"), run.erp, run.store, run.rules
    )


@command(
    *RULE_OPTIONS,
    ("--whole-history", {"action": "store_true", "help": "the export has it all"}),
)
def refresh_lookup(run: Run) -> None:
    """Update the stored item lookup with a new receipt export."""
    upkeep.refresh_from_export(run.erp, run.store, run.rules, run.args.whole_history)


@command(
    ("--factors", {"nargs": "+", "type": int, "default": forecasting.QUANTITY_FACTORS})
)
def what_if(run: Run) -> None:
    """Predict each item's lead time at several order quantities."""
    forecasting.predict_by_quantity(run.store, run.args.factors)


@command(*CYCLE_OPTIONS, *RULE_OPTIONS, ("--business-days", {"action": "store_true"}))
def open_orders(run: Run) -> None:
    """Predict the arrival date of each open order line."""
    run_date = run.args.run_date
    business_days = run.args.business_days
    ordering.forecast_open_orders(
        run.erp, run.store, run_date, run.rules, business_days
    )


@command(*CYCLE_OPTIONS)
def replenish(run: Run) -> None:
    """Batch the stored shortages into purchase proposals and write a decision trace."""
    ordering.plan_replenishment(run.store, run.cycle)
    ordering.trace_replenishment(run.store, run.cycle)


@command(*CYCLE_OPTIONS, *RULE_OPTIONS)
def purchase_batches(run: Run) -> None:
    """Group the stored shortages that open orders don't cover into dated purchase batches."""
    open_lines_df = datasets.load_open_lines(run.erp, run.rules)
    ordering.batch_purchases(
        open_lines_df, run.store, run.cycle.run_date, run.cycle.review_days
    )


@command(*CYCLE_OPTIONS, *RULE_OPTIONS)
def peg_orders(run: Run) -> None:
    """Peg open order lines to the stored shortages and flag which to expedite or defer."""
    ordering.peg_open_orders(
        datasets.load_open_lines(run.erp, run.rules), run.store, run.cycle
    )


@command(
    *RULE_OPTIONS, ("--starts", {"help": "CSV of chosen work_order and new_start"})
)
def reschedule(run: Run) -> None:
    """Move work orders to suggested or user-supplied start dates and recompute net requirements."""
    stock_df = datasets.purchased(run.erp, run.rules).select("item_id", "stock")
    starts_df = (
        parse_columns(read_csv_text(run.spark, run.args.starts))
        if run.args.starts
        else None
    )
    master_df = join_on(run.store.read("master_report"), stock_df, "item_id")
    ordering.reschedule_plan(master_df, run.store, starts_df)


@command(*CYCLE_OPTIONS)
def stoppage_risk(run: Run) -> None:
    """List the work orders whose missing material would arrive too late."""
    shortages_df = run.store.read("material_shortages")
    ordering.report_stoppage_risk(shortages_df, run.store, run.args.run_date)


@command()
def master_report(run: Run) -> None:
    """Build the master report by joining the stored order labels to all requirements."""
    ordering.build_master_report(run.store)


@command(
    *JDBC_OPTIONS,
    ("--database", {"default": "planning", "help": "catalog database, unless JDBC"}),
)
def publish(run: Run) -> None:
    """Publish the stored reports to a catalog or JDBC database."""
    report_dfs = {table: run.store.read(table) for table in ordering.PUBLISHED_REPORTS}
    if run.args.jdbc_url:
        target = run.database
    else:
        target = CatalogDatabase(run.store.section("published"), run.args.database)
    run.store.write("publication", ordering.publish_reports(report_dfs, target))


@command(("table", {}))
def export_csv(run: Run) -> None:
    """Write a stored table as CSV files for spreadsheets."""
    run.store.write_csv(f"{run.args.table}_csv", run.store.read(run.args.table))


@command(
    ("name", {"choices": ["order-lines", *STREAMS]}),
    ("--feed", {"required": True, "help": "folder in which export files arrive"}),
    ("--files-per-batch", {"type": int, "default": Feed.files_per_batch}),
    (
        "--interval",
        {"help": "keep running, with a batch this often, such as '5 minutes'"},
    ),
)
def stream(run: Run) -> None:
    """Run a streaming query that updates a live table as export files arrive."""
    feed = Feed(run.args.feed, run.args.files_per_batch, run.args.interval)
    if run.args.name in STREAMS:
        live_table = STREAMS[run.args.name](feed, run.erp, run.store)
    else:
        live_table = order_lines.track_order_lines(feed, run.store)
    live_table.query.awaitTermination()


@command(
    *BOOSTING_OPTIONS,
    ("name", {"choices": discover_queries(), "metavar": "NAME", "help": "see below"}),
)
def query(run: Run) -> None:
    """Run a named query against the exports and store its result."""
    if run.args.from_extract:
        raise InputError(
            "named queries read the exports; the other commands can read the extract"
        )
    query_fn = discover_queries()[run.args.name]
    if "boosting" in inspect.signature(query_fn).parameters:
        query_fn = partial(query_fn, boosting=run.boosting)
    run.store.write(run.args.name, query_fn(run.spark, run.erp.folder.path))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", help="folder of exported tables")
        subparser.add_argument(
            "--output", required=True, help="folder that jobs read and write"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        for flag, kwargs in (FROM_EXTRACT_OPTION, *options):
            subparser.add_argument(flag, **kwargs)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if its input is invalid or a check fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadwise").setLevel(logging.INFO)
    spark = build_session(f"leadwise {args.command}", _parse_key_values(args.conf))
    handler, _ = COMMANDS[args.command]
    try:
        handler(Run(spark, args))
    except (InputError, CheckFailed) as exc:
        log.error("%s", exc)
        return 1
    except SparkRuntimeException as exc:
        if exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        log.error("%s", exc.getMessageParameters()["errorMessage"])
        return 1
    return 0
