"""Command-line interface: refresh all layers, run a query, load a warehouse and report from it, or run a stream."""

from __future__ import annotations

import argparse
import difflib
import inspect
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException

from leadledger import catalog
from leadledger.ingest.raw_layer import ExportError, Exports
from leadledger.ingest.refresh import LAYERS, LayerError, RefreshPipeline
from leadledger.ingest.warehouse import ReportRequest, Warehouse
from leadledger.plans.pricing import read_price_card
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.session import build_session
from leadledger.sources.schemas import ALL_FEEDS
from leadledger.sources.tables import read_table, store_table, table_path
from leadledger.streaming.files import FeedIngest
from leadledger.streaming.job import StreamJob
from leadledger.streaming.messages import MessageCost
from leadledger.streaming.sales import RetentionRevenue, RevisedSales
from leadledger.streaming.touches import CustomerState, DailyLeads

STREAM_JOBS = {
    "feed-ingest": FeedIngest,
    "daily-leads": DailyLeads,
    "customer-state": CustomerState,
    "message-cost": MessageCost,
    "revised-sales": RevisedSales,
    "retention-revenue": RetentionRevenue,
}


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError, TypeError, KeyError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read rules from {path}: {error}"
        ) from error


def _parse_file_prefix(text: str) -> tuple[str, str]:
    feed, _, prefix = text.partition("=")
    if feed not in ALL_FEEDS or not prefix:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PREFIX with one of the feeds {', '.join(ALL_FEEDS)}"
        )
    return feed, prefix


def _validate_query_name(name: str) -> str:
    if name not in catalog.all_queries():
        (closest_match,) = difflib.get_close_matches(
            name, catalog.all_queries(), n=1, cutoff=0
        )
        raise argparse.ArgumentTypeError(
            f"there is no query {name}; the nearest is {closest_match}"
        )
    return name


def _list_queries(_: argparse.Namespace) -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.discover_queries(package).items():
            print(f"  {name:28}{inspect.getdoc(query).splitlines()[0]}")
            if parameters := catalog.get_query_parameters(query):
                print(
                    f"  {'':28}--set {' '.join(f'{parameter}=...' for parameter in parameters)}"
                )


def _run_query(options: argparse.Namespace) -> None:
    query = catalog.all_queries()[options.name]
    kwargs = catalog.build_query_kwargs(query, options.settings, options.rules)
    result = query(build_session(), options.data_dir, **kwargs)
    if options.output_dir:
        store_table(result, options.output_dir, options.name)
        print(table_path(options.output_dir, options.name))
    else:
        result.show(truncate=40)


def _build_exports(options: argparse.Namespace) -> Exports:
    return Exports(
        options.source_dir,
        dict(options.prefix),
        options.strict,
        options.optional,
        options.null_words,
    )


def _run_load(options: argparse.Namespace) -> None:
    Warehouse(build_session(), options.warehouse_dir).load(_build_exports(options))
    print(options.warehouse_dir)


def _run_report(options: argparse.Namespace) -> None:
    request = ReportRequest(
        options.start,
        options.end,
        options.countries,
        options.networks,
        options.partners,
    )
    Warehouse(build_session(), options.warehouse_dir, options.rules).report(
        request, options.csv_file
    )
    print(options.csv_file)


def _run_refresh(options: argparse.Namespace) -> None:
    pipeline = RefreshPipeline(
        build_session(),
        _build_exports(options),
        options.output_dir,
        options.rules,
        options.daily_fx,
    )
    if options.resume:
        pipeline.resume(options.stop_after)
    else:
        pipeline.run(options.start_at, options.stop_after)
    for layer in pipeline.complete_layers():
        print(pipeline.folder(layer))


def _build_stream_job(options: argparse.Namespace) -> StreamJob:
    job_class = STREAM_JOBS[options.job]
    if job_class is MessageCost and not options.data_dir:
        raise SystemExit("message-cost needs --data-dir")
    spark = build_session()
    common_args = (spark, options.landing_dir, options.output_dir)
    if job_class is FeedIngest:
        return FeedIngest(*common_args, dict(options.prefix))
    if job_class is MessageCost:
        card = read_price_card(spark, options.data_dir)
        return MessageCost(
            *common_args,
            read_table(spark, options.data_dir, "touches"),
            card,
            options.rules,
        )
    return job_class(*common_args, options.rules)


def _run_stream(options: argparse.Namespace) -> None:
    job = _build_stream_job(options)
    job.start(options.every).awaitTermination()
    job.result().show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadledger", description="Profit and loss of affiliate traffic."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--rules",
        type=_load_rules_file,
        default=DEFAULT_RULES,
        help="JSON file with changed rules",
    )

    prefix_parser = argparse.ArgumentParser(add_help=False)
    prefix_parser.add_argument(
        "--prefix",
        type=_parse_file_prefix,
        action="append",
        default=[],
        metavar="FEED=PREFIX",
        help="how a feed's file names start, if not with the feed's name",
    )

    exports_parser = argparse.ArgumentParser(add_help=False, parents=[prefix_parser])
    exports_parser.add_argument("source_dir")
    exports_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )
    exports_parser.add_argument(
        "--optional",
        choices=ALL_FEEDS,
        nargs="+",
        default=[],
        metavar="FEED",
        help="feeds that may have no file",
    )
    exports_parser.add_argument(
        "--null-words",
        nargs="+",
        default=[],
        metavar="WORD",
        help="texts that mean a missing value",
    )

    subparsers.add_parser(
        "list", help="list the queries and their parameters"
    ).set_defaults(run=_list_queries)

    query_parser = subparsers.add_parser(
        "query", parents=[rules_parser], help="run a query over a folder of tables"
    )
    query_parser.add_argument("name", type=_validate_query_name)
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--set",
        dest="settings",
        action="extend",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="parameters such as start=2025-07-01, countries=mx,co or networks=none",
    )
    query_parser.add_argument(
        "--output-dir",
        help="store the result here as Parquet instead of showing its first rows",
    )
    query_parser.set_defaults(run=_run_query)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[exports_parser, rules_parser],
        help="rebuild all layers from export files",
    )
    refresh_parser.add_argument("output_dir")
    start_group = refresh_parser.add_mutually_exclusive_group()
    start_group.add_argument("--start-at", choices=LAYERS, default=LAYERS[0])
    start_group.add_argument(
        "--resume",
        action="store_true",
        help="start at the first layer that is not complete",
    )
    refresh_parser.add_argument("--stop-after", choices=LAYERS, default=LAYERS[-1])
    refresh_parser.add_argument(
        "--daily-fx",
        action="store_true",
        help="convert SMS cost at the rates in the fx_rates export",
    )
    refresh_parser.set_defaults(run=_run_refresh)

    load_parser = subparsers.add_parser(
        "load",
        parents=[exports_parser],
        help="load export files into a warehouse stored by day",
    )
    load_parser.add_argument("warehouse_dir")
    load_parser.set_defaults(run=_run_load)

    report_parser = subparsers.add_parser(
        "report",
        parents=[rules_parser],
        help="write a warehouse's mart for some dates as CSV",
    )
    report_parser.add_argument("warehouse_dir")
    report_parser.add_argument("csv_file")
    report_parser.add_argument(
        "--start", type=date.fromisoformat, required=True, help="the first day"
    )
    report_parser.add_argument(
        "--end", type=date.fromisoformat, required=True, help="the day after the last"
    )
    for filter_name in ("countries", "networks", "partners"):
        report_parser.add_argument(
            f"--{filter_name}",
            nargs="+",
            help=f"the {filter_name} to keep; all by default",
        )
    report_parser.set_defaults(run=_run_report)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[prefix_parser, rules_parser],
        help="process the files that land in a folder",
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--every",
        help="keep running, and look for files at an interval such as '1 minute'",
    )
    stream_parser.add_argument(
        "--data-dir",
        help="for message-cost: the folder with the touches and the rate cards",
    )
    stream_parser.set_defaults(run=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (
        ExportError,
        LayerError,
        catalog.ParameterError,
        AnalysisException,
    ) as error:
        raise SystemExit(f"leadledger: {error}") from error
