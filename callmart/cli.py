"""Build, maintain and query a call-record warehouse, and predict customer churn."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from callmart.churn.cases import (
    CORRECTIONS,
    aggregate_calendar_usage,
    build_case_table,
    point_in_time_cases,
)
from callmart.churn.catalog import build_model_catalog, read_model
from callmart.churn.models import ALGORITHMS, RANDOM_FOREST
from callmart.functions.dates import DAY_PART_STARTS, DAY_PARTS
from callmart.operators.frames import materialize
from callmart.periods import DEFAULT_WINDOW, ObservationWindow
from callmart.plans import (
    churn_risk,
    contract_cleanup,
    leakage_study,
    maintenance,
    model_study,
    month_close,
    refresh,
    report_pack,
    retention,
    warehouse_build,
)
from callmart.plans.runs import RunPaused
from callmart.reports.bills import itemized_bill
from callmart.reports.usage import build_priced_usage
from callmart.session import build_session
from callmart.sources import call_files, csv_import
from callmart.sources.schemas import SCHEMAS
from callmart.sources.store import Store
from callmart.sources.tables import Sources
from callmart.streaming import bills, contract_history, monitoring, rating, silence
from callmart.warehouse.pricing import FACT_TABLE
from callmart.warehouse.records import union_feeds
from callmart.warehouse.star import Star

EXIT_PAUSED = 3
MAX_DISPLAY_ROWS = 100


def import_csv(
    spark: SparkSession, csv_folder: str, output: str, tables: list[str]
) -> DataFrame:
    """Import CSV exports into a folder that the other commands use as input."""
    return csv_import.import_profile(
        csv_import.import_exports(spark, csv_folder, output, tables)
    )


def import_call_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse raw export lines into typed call records and quarantine malformed lines."""
    store = Store(spark, output)
    call_files.import_call_lines(Sources(spark, source).read("call_file_lines"), store)
    return call_files.import_outcome(store).groupBy("status").count()


def clean_contracts(
    spark: SparkSession,
    source: str,
    output: str,
    exclude: list[tuple[str, date | None]],
) -> DataFrame:
    """Drop excluded and superseded contracts and repair end dates. Pass the output to a build with --cleaned."""
    store = contract_cleanup.clean_contracts(spark, source, output, exclude)
    return store.read(contract_cleanup.CHECKED_CONTRACTS).groupBy("status").count()


def build_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str,
    as_of: date,
    months_per_step: int,
    max_steps: int | None,
    day_parts: list[int],
    cleaned: str | None,
) -> DataFrame:
    """Build the star schema and its data quality checks, or resume an interrupted build."""
    settings = (as_of, months_per_step, max_steps, day_parts, cleaned)
    store = warehouse_build.build_warehouse(spark, source, warehouse, *settings)
    return warehouse_build.warehouse_summary(store, store.outputs)


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str,
    output: str,
    as_of: date,
    day_parts: list[int],
    window: ObservationWindow,
) -> DataFrame:
    """Build the warehouse if needed, ingest new call files, merge late-arriving calls and publish the reports."""
    return refresh.refresh_warehouse(
        spark, source, warehouse, output, as_of, day_parts, window
    )


def restate_bills(
    spark: SparkSession, source: str, warehouse: str, output: str
) -> DataFrame:
    """Publish monthly bill adjustments for late-arriving calls not yet merged into the warehouse."""
    store = Store(spark, warehouse)
    late_calls_df = Sources(spark, source).read("late_calls")
    adjustments_df = maintenance.pending_bill_adjustments(
        store, late_calls_df, store.read("customers"), store.read("call_rates")
    )
    return Store(spark, output).save("bill_adjustments", adjustments_df)


def apply_late_calls(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Merge late-arriving and corrected calls into the warehouse."""
    store = Store(spark, warehouse)
    late_calls_df = Sources(spark, source).read("late_calls")
    maintenance.apply_late_calls(
        store, late_calls_df, store.read("customers"), store.read("call_rates")
    )
    return warehouse_build.fact_summary(store).orderBy("month_start")


def apply_contract_updates(spark: SparkSession, source: str, output: str) -> None:
    """Merge contract updates into the current contracts table, creating it on the first run."""
    star = Star(spark, source)
    store = Store(spark, output)
    if maintenance.CONTRACTS_TABLE not in store:
        maintenance.load_contracts(store, star.contracts)
    maintenance.apply_contract_updates(store, star.sources.read("contract_updates"))


def publish_reports(
    spark: SparkSession, warehouse: str, output: str, window: ObservationWindow
) -> DataFrame:
    """Publish all revenue, customer and traffic reports from a single warehouse snapshot."""
    return report_pack.pack_summary(
        report_pack.publish_reports(spark, warehouse, output, window)
    )


def close_month(
    spark: SparkSession, warehouse: str, output: str, month_num: int
) -> DataFrame:
    """Publish one month's ranking, call counts and itemized bills, reading only that month's data."""
    store = month_close.close_month(spark, warehouse, output, month_num)
    return month_close.closed_month_summary(store, month_num).orderBy(
        "revenue", ascending=False
    )


def bill(
    spark: SparkSession, warehouse: str, phone_number: str, month_num: int
) -> DataFrame:
    """Show one customer's itemized bill for one month."""
    return itemized_bill(
        build_priced_usage(Store(spark, warehouse).read(FACT_TABLE)),
        phone_number,
        month_num,
    )


def study_models(
    spark: SparkSession,
    warehouse: str,
    output: str,
    window: ObservationWindow,
    correct: list[str],
) -> DataFrame:
    """Train, save and compare models for three algorithms on the full and undersampled training sets."""
    store = Store(spark, output)
    model_study.study_models(
        _load_cases(Store(spark, warehouse), window, correct), store
    )
    return model_study.study_summary(store)


def tune_models(
    spark: SparkSession,
    warehouse: str,
    output: str,
    window: ObservationWindow,
    correct: list[str],
) -> DataFrame:
    """Tune decision tree and random forest depth by cross-validation and save the best model of each type."""
    return model_study.tune_models(
        _load_cases(Store(spark, warehouse), window, correct), Store(spark, output)
    )


def study_leakage(
    spark: SparkSession, warehouse: str, output: str, window: ObservationWindow
) -> DataFrame:
    """Measure how data leakage from outside a case's month affects each algorithm's score."""
    store = Store(spark, warehouse)
    return leakage_study.study_leakage(
        store.read(FACT_TABLE), store.read("customers"), window, Store(spark, output)
    )


def score_churn_risk(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date,
    window: ObservationWindow,
    algorithm: str,
    max_steps: int | None,
) -> None:
    """Compute and save a churn probability for each customer and month, starting from the raw tables."""
    churn_risk.score_churn_risk(
        spark, source, output, as_of, window, algorithm, max_steps
    )


def train_retention_model(
    spark: SparkSession, warehouse: str, output: str, window: ObservationWindow
) -> None:
    """Train and save a retention model, holding out the last month of the window."""
    cases_df = _load_point_in_time_cases(Store(spark, warehouse), window)
    retention.publish_retention_model(cases_df, Store(spark, output), window.last_month)


def retention_list(
    spark: SparkSession, warehouse: str, output: str, window: ObservationWindow
) -> DataFrame:
    """Rank customers by churn risk for the window's last month, using the retention model in the output folder."""
    cases_df = _load_point_in_time_cases(Store(spark, warehouse), window)
    return retention.publish_retention_list(
        cases_df, Store(spark, output), window.last_month
    ).orderBy("risk_rank")


def risk_reasons(
    spark: SparkSession, warehouse: str, output: str, window: ObservationWindow
) -> DataFrame:
    """Publish the feature contributions to each score on the retention list."""
    cases_df = _load_point_in_time_cases(Store(spark, warehouse), window)
    return retention.publish_risk_reasons(
        cases_df, Store(spark, output), window.last_month
    )


def list_models(spark: SparkSession, folder: str) -> DataFrame:
    """List the published models in an output folder with their settings and features."""
    return build_model_catalog(Store(spark, folder))


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    interval: str | None,
    max_files: int | None,
) -> None:
    """Stream incoming files into a table, resuming from the last checkpoint for this output."""
    star = Star(spark, source)
    store = Store(spark, output)
    if job == "history":
        updates_df = star.sources.stream("contract_updates", max_files)
        streaming_query = contract_history.start_contract_history(
            updates_df, store, interval
        )
    elif job in ("traffic", "silence"):
        start_query = (
            monitoring.start_hourly_traffic
            if job == "traffic"
            else silence.start_silence_alerts
        )
        streaming_query = start_query(
            _read_traffic_stream(star, max_files), store, interval
        )
    else:
        start_query = (
            rating.start_call_rating if job == "rating" else bills.start_monthly_bills
        )
        rater = rating.Rater(
            store, materialize(star.contracts, "contracts"), star.call_rates
        )
        streaming_query = start_query(
            _read_traffic_stream(star, max_files), rater, interval
        )
    streaming_query.awaitTermination()


def stream_scores(
    spark: SparkSession,
    source: str,
    output: str,
    window: ObservationWindow,
    interval: str | None,
    max_files: int | None,
) -> None:
    """Update churn scores from streaming calls, using the retention model in the output folder."""
    star = Star(spark, source)
    store = Store(spark, output)
    model = read_model(store, store[retention.RETENTION_MODEL])
    rater = rating.Rater(
        store, materialize(star.customers, "customers"), star.call_rates
    )
    bills.start_churn_scoring(
        _read_traffic_stream(star, max_files), rater, model, window, interval
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, source: str, save_in: str | None
) -> DataFrame:
    """Run one of the library's named queries directly on the raw tables."""
    result_df = discover_queries()[name](spark, source)
    return Store(spark, save_in).save(name, result_df) if save_in else result_df


def sql(
    spark: SparkSession, folder: str, statement: str, save_in: str | None
) -> DataFrame:
    """Run Spark SQL on the published tables of any output folder."""
    Store(spark, folder).register_views()
    result_df = spark.sql(statement)
    return Store(spark, save_in).save("result", result_df) if save_in else result_df


def compact(spark: SparkSession, folder: str, table: str) -> None:
    """Compact each partition of a table into a single folder. Running streams do this automatically."""
    Store(spark, folder).compact(table)


def list_superseded(spark: SparkSession, folder: str) -> None:
    """Print the folders that the published snapshot no longer references, for a cleanup job to delete."""
    for superseded_folder in Store(spark, folder).superseded_folders():
        print(superseded_folder)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    packages = ("sources", "warehouse", "reports", "churn", "plans", "streaming")
    return {
        name: function
        for module in (
            import_module(f"callmart.{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def named_contract(text: str) -> tuple[str, date | None]:
    """Parse ``PHONE,YYYY-MM-DD`` into a phone number and date of birth. The date may be empty."""
    phone_number, dob = text.rsplit(",", 1)
    return phone_number, date.fromisoformat(dob) if dob else None


COMMANDS = (
    import_csv,
    import_call_files,
    clean_contracts,
    build_warehouse,
    refresh_warehouse,
    restate_bills,
    apply_late_calls,
    apply_contract_updates,
    publish_reports,
    close_month,
    bill,
    study_models,
    tune_models,
    study_leakage,
    score_churn_risk,
    train_retention_model,
    retention_list,
    risk_reasons,
    list_models,
    stream,
    stream_scores,
    query,
    sql,
    compact,
    list_superseded,
)

# Argument definitions shared by all commands, matched by name to each command function's parameters.
ARGUMENTS = {
    "source": {"help": "input folder with the raw tables"},
    "warehouse": {"help": "folder of the stored warehouse"},
    "output": {"help": "folder to publish in"},
    "folder": {"help": "output folder of any job"},
    "csv_folder": {"help": "folder with a file or folder <table>.csv per table"},
    "phone_number": {"help": "exactly as the exchange writes it"},
    "month_num": {"type": int, "help": "1 to 12"},
    "job": {"choices": ("rating", "bills", "traffic", "silence", "history")},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a query in which tables go by their names"},
    "table": {"help": "name of a published table"},
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day on which ages and tenures are measured",
    },
    "--window": {
        "type": ObservationWindow.parse,
        "default": DEFAULT_WINDOW,
        "help": "months, as 2021-01..2021-04",
    },
    "--tables": {
        "nargs": "+",
        "choices": SCHEMAS,
        "default": csv_import.EXPORTED_TABLES,
        "metavar": "TABLE",
    },
    "--months-per-step": {
        "type": int,
        "default": warehouse_build.MONTHS_PER_STEP,
        "help": "fact months per write",
    },
    "--max-steps": {
        "type": int,
        "help": f"pause after this many steps, with exit status {EXIT_PAUSED}",
    },
    "--day-parts": {
        "nargs": 4,
        "type": int,
        "default": DAY_PART_STARTS,
        "metavar": tuple(DAY_PARTS),
        "help": "hours",
    },
    "--cleaned": {
        "help": "output folder of clean-contracts, to use instead of the exported contracts"
    },
    "--exclude": {
        "nargs": "+",
        "type": named_contract,
        "default": [],
        "metavar": "PHONE,YYYY-MM-DD",
    },
    "--correct": {
        "nargs": "+",
        "choices": CORRECTIONS,
        "default": [],
        "help": "leaks to take out of the cases",
    },
    "--algorithm": {"choices": ALGORITHMS, "default": RANDOM_FOREST},
    "--interval": {
        "help": "keep running and look for files this often, as '5 minutes'; by default stop when done"
    },
    "--max-files": {"type": int, "help": "files per feed and micro-batch"},
    "--save-in": {"help": "folder in which to publish the whole result"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="callmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            argument = (
                parameter
                if parameter in ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("callmart").setLevel(logging.INFO)
    try:
        result_df = arguments.pop("command")(build_session(), **arguments)
    except RunPaused as exc:
        print(f"{exc} Run the same command again to continue.")
        return EXIT_PAUSED
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _load_cases(
    warehouse: Store, window: ObservationWindow, corrections: list[str]
) -> DataFrame:
    return build_case_table(
        warehouse.read(FACT_TABLE), warehouse.read("customers"), window, corrections
    )


def _load_point_in_time_cases(warehouse: Store, window: ObservationWindow) -> DataFrame:
    usage_df = aggregate_calendar_usage(warehouse.read(FACT_TABLE))
    return materialize(
        point_in_time_cases(usage_df, warehouse.read("customers"), window), "cases"
    )


def _read_traffic_stream(star: Star, max_files: int | None) -> DataFrame:
    return union_feeds(lambda feed: star.sources.stream(feed, max_files))
