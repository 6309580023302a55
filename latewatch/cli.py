"""The command line: one command per job, each leading from an input folder to an output folder."""

from __future__ import annotations

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from latewatch.functions.dates import MONTHS, WEEKDAYS
from latewatch.learning.boosting import BoostingSettings
from latewatch.operators.features import FeatureBuilder, feature_table
from latewatch.operators.geocoding import SellerProxy
from latewatch.operators.promises import sla_report
from latewatch.operators.reports import ViewFilter
from latewatch.plans import (
    feature_store,
    ingest,
    promotion,
    reporting,
    scoring,
    support,
    training,
)
from latewatch.plans.run_folder import RunFolder
from latewatch.queries.registry import get_named_queries
from latewatch.session import build_session
from latewatch.sources.catalog import Sources, table_exists, read_table, read_tables
from latewatch.sources.csv_exports import read_csv_folder
from latewatch.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    GEOLOCATION,
    ORDER_UPDATES,
    ORDERS,
    SCENARIO_REQUESTS,
    SELLERS,
)
from latewatch.streaming.feeds import Feed
from latewatch.streaming.model_quality import ModelQualityMonitor
from latewatch.streaming.monitors import create_daily_monitor, create_lane_monitor
from latewatch.streaming.orders import OrderUpserter, OverdueOrderMonitor
from latewatch.streaming.scoring import ScoringStream
from latewatch.streaming.zip_lookup import ZipLookupStream

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]


def load_exports(spark: SparkSession, options: Options) -> None:
    """Load a folder of CSV files, or its table of export lines, into the four typed source tables."""
    if options.multiline:
        outcomes = ingest.load_multiline_folder(spark, options.input, options.output)
    elif table_exists(spark, options.input, EXPORT_LINES):
        outcomes = ingest.load_exports(
            read_table(spark, options.input, EXPORT_LINES), options.output
        )
    else:
        outcomes = ingest.load_exports(
            read_csv_folder(spark, options.input), options.output
        )
    outcomes.groupBy("dataset", "outcome").sum("line_count").orderBy(
        "dataset", "outcome"
    ).show()


def build_base(spark: SparkSession, options: Options) -> None:
    """Store the delivered orders with their customer's position and nearest seller."""
    sources = Sources.read(spark, options.input)
    RunFolder(spark, options.output).table("base_table").write(
        FeatureBuilder.build(sources).base_table(sources.orders)
    )


def build_features(spark: SparkSession, options: Options) -> None:
    """Store the feature table, and export it as CSV if asked."""
    features = feature_table(Sources.read(spark, options.input))
    stored = feature_store.store_feature_table(
        features, RunFolder(spark, options.output)
    )
    if options.csv:
        feature_store.export_feature_table(
            stored, f"{options.output}/feature_table_csv"
        )


def refresh_features(spark: SparkSession, options: Options) -> None:
    """Merge the input's order updates into the stored feature table."""
    updates = read_table(spark, options.input, ORDER_UPDATES)
    feature_store.refresh_feature_table(
        Sources.read(spark, options.input), updates, RunFolder(spark, options.output)
    )


def build_support(spark: SparkSession, options: Options) -> None:
    """Store the location lookups, the option lists and the cleaning audit."""
    support.store_support_tables(
        Sources.read(spark, options.input), RunFolder(spark, options.output)
    )


def train(spark: SparkSession, options: Options) -> None:
    """Run or resume the whole training job, and print its metadata."""
    boosting = BoostingSettings(trees=options.trees)
    run = training.run_training(
        spark, options.input, options.output, boosting, options.retrain
    )
    print(json.dumps(run.read_metadata(), indent=2))


def promote(spark: SparkSession, options: Options) -> None:
    """Retrain on the input's order updates, and let the new model serve only if it beats the old one."""
    updates = read_table(spark, options.input, ORDER_UPDATES)
    promotion.retrain_and_promote(
        Sources.read(spark, options.input), updates, options.output
    ).show()


def overview(spark: SparkSession, options: Options) -> None:
    """Print a run's metadata, leaderboard, leading features, cleaning audit and choices of location."""
    run = RunFolder(spark, options.run)
    sources = Sources.read(spark, options.input)
    print(json.dumps(run.read_metadata(), indent=2))
    run.leaderboard.read().drop("feature_columns").orderBy("rank").show(truncate=False)
    run.importance.read().orderBy("rank").show(15, truncate=False)
    support.load_cleaning_funnel(run, sources).orderBy("step", "metric").show(
        truncate=False
    )
    support.load_location_options(run, sources).orderBy("kind", "state", "city").show(
        truncate=60
    )


def query(spark: SparkSession, options: Options) -> None:
    """Store the result of a named query."""
    result = get_named_queries()[options.name](spark, options.input)
    RunFolder(spark, options.output).table(options.name).write(result)


def report(spark: SparkSession, options: Options) -> None:
    """Write the operations report; the input is a folder with a stored feature table."""
    view = ViewFilter(options.months, options.weekdays, options.min_km, options.max_km)
    reporting.risk_report(RunFolder(spark, options.input), view, options.output).filter(
        "report = 'kpis'"
    ).show()


def report_promises(spark: SparkSession, options: Options) -> None:
    """Store the share of broken delivery promises by state and month due."""
    promises = sla_report(
        *read_tables(spark, options.input, ORDERS, CUSTOMERS), options.cut_off
    )
    RunFolder(spark, options.output).table("sla_report").write(promises)


def score_scenarios(spark: SparkSession, options: Options) -> None:
    """Score the input's what-if requests with a saved model."""
    requests = read_table(spark, options.requests or options.input, SCENARIO_REQUESTS)
    scoring.score_scenarios(requests, _load_scorer(spark, options), options.output)


def explain_scenarios(spark: SparkSession, options: Options) -> None:
    """Store what each input adds to the score of each what-if request, under a saved logistic model."""
    requests = read_table(
        spark, options.requests or options.input, SCENARIO_REQUESTS
    ).distinct()
    RunFolder(spark, options.output).table("scenario_explanations").write(
        _load_scorer(spark, options).explain(requests)
    )


def score_open_orders(spark: SparkSession, options: Options) -> None:
    """Score the orders that are still under way with a saved model."""
    sources = Sources.read(spark, options.input)
    bundle_folder = options.bundle or RunFolder(spark, options.run).model_bundle.folder
    scoring.score_open_orders(
        sources.orders, FeatureBuilder.build(sources), bundle_folder, options.output
    )


def follow_requests(spark: SparkSession, options: Options) -> None:
    """Score what-if requests as they arrive."""
    ScoringStream(spark, _load_scorer(spark, options), options.output).start(
        _build_feed(options)
    ).awaitTermination()


def follow_orders(spark: SparkSession, options: Options) -> None:
    """Keep a copy of the orders current with the change feed."""
    OrderUpserter(spark, options.output).start(
        read_table(spark, options.input, ORDERS), _build_feed(options)
    ).awaitTermination()


def follow_overdue(spark: SparkSession, options: Options) -> None:
    """Keep the list of overdue orders current with the change feed."""
    orders = read_table(spark, options.input, ORDERS)
    OverdueOrderMonitor(spark, options.output).start(
        orders, _build_feed(options)
    ).awaitTermination()


def follow_days(spark: SparkSession, options: Options) -> None:
    """Keep the late share by day and state current with the change feed."""
    create_daily_monitor(
        read_table(spark, options.input, CUSTOMERS), options.output
    ).start(_build_feed(options)).awaitTermination()


def follow_lanes(spark: SparkSession, options: Options) -> None:
    """Keep the late share by lane and distance band current with the change feed."""
    customers, sellers, geolocation = read_tables(
        spark, options.input, CUSTOMERS, SELLERS, GEOLOCATION
    )
    proxy = SellerProxy.build(customers, sellers, geolocation)
    create_lane_monitor(customers, proxy, options.output).start(
        _build_feed(options)
    ).awaitTermination()


def follow_quality(spark: SparkSession, options: Options) -> None:
    """Score open orders from the change feed, and keep the weekly quality of those scores current."""
    sources = Sources.read(spark, options.input)
    bundle_folder = options.bundle or RunFolder(spark, options.run).model_bundle.folder
    monitor = ModelQualityMonitor(
        FeatureBuilder.build(sources), sources.orders, bundle_folder, options.output
    )
    monitor.start(_build_feed(options)).awaitTermination()


def follow_fixes(spark: SparkSession, options: Options) -> None:
    """Keep the ZIP lookup current as position fixes arrive."""
    ZipLookupStream(spark, options.output).start(
        _build_feed(options)
    ).awaitTermination()


def _load_scorer(spark: SparkSession, options: Options) -> scoring.ScenarioScorer:
    return scoring.ScenarioScorer.load(
        RunFolder(spark, options.run), options.input, options.bundle
    )


def _build_feed(options: Options) -> Feed:
    return Feed(options.feed, options.files_per_batch, options.interval)


def build_parser() -> argparse.ArgumentParser:
    """Describe all commands and their options."""
    parser = argparse.ArgumentParser(
        prog="latewatch", description="Late-delivery analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    tables, model, stream = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    tables.add_argument("input", help="folder to read")
    model.add_argument("--run", required=True, help="output folder of `train`")
    model.add_argument(
        "--bundle", help="folder of a model bundle to use instead of the run's"
    )
    stream.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--interval",
        help="keep running with a batch every so often, such as '5 minutes'",
    )

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=list(shared),
        )
        if command is not overview:
            subparser.add_argument("output", help="folder to write")
        subparser.set_defaults(command=command)
        return subparser

    for command in (build_base, build_support, refresh_features, promote):
        add(command, tables)
    add(load_exports, tables).add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )
    add(build_features, tables).add_argument(
        "--csv", action="store_true", help="also export the table as CSV"
    )

    trainer = add(train, tables)
    trainer.add_argument(
        "--retrain", action="store_true", help="train even if the output is complete"
    )
    trainer.add_argument("--trees", type=int, default=BoostingSettings.trees)

    add(overview, tables).add_argument("run", help="output folder of `train`")
    add(query, tables).add_argument(
        "--name", required=True, choices=get_named_queries(), metavar="QUERY"
    )

    reporter = add(report, tables)
    reporter.add_argument(
        "--months", nargs="*", choices=MONTHS, default=ViewFilter.months
    )
    reporter.add_argument(
        "--weekdays", nargs="*", choices=WEEKDAYS, default=ViewFilter.weekdays
    )
    reporter.add_argument("--min-km", type=float, default=ViewFilter.min_km)
    reporter.add_argument("--max-km", type=float, default=ViewFilter.max_km)

    cut_off = {
        "type": datetime.datetime.fromisoformat,
        "help": "promises before this local time were due",
    }
    add(report_promises, tables).add_argument("--cut-off", required=True, **cut_off)

    for command in (score_scenarios, explain_scenarios):
        add(command, tables, model).add_argument(
            "--requests", help="folder of the requests, if not the input"
        )
    add(score_open_orders, tables, model)
    for command in (follow_requests, follow_quality):
        add(command, tables, model, stream)
    for command in (follow_orders, follow_overdue, follow_days, follow_lanes):
        add(command, tables, stream)
    add(follow_fixes, stream)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("latewatch").setLevel(logging.INFO)
    options.command(
        build_session(settings=dict(pair.split("=", 1) for pair in options.conf)),
        options,
    )
