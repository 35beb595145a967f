"""Command-line interface. Invalid requests and failed checks print an error and exit with 1."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from meristem.actions import configured
from meristem.catalog import (
    UnsupportedOption,
    discover_queries,
    get_query_options,
    parse_options,
)
from meristem.definitions import ALL_CHANNELS
from meristem.marts.views import register_views
from meristem.metrics.queries import metric_for_channel
from meristem.metrics.questions import (
    QuestionNotUnderstood,
    load_or_train_classifier,
    parse_question,
)
from meristem.metrics.requests import MetricRequest, UnsupportedRequest
from meristem.models.warehouse import (
    DROPPED_ROWS_SETTING,
    FAIL,
    REPORT,
    UnreadableRowsError,
    Warehouse,
)
from meristem.plans import batch
from meristem.plans.deliveries import apply_delivery
from meristem.plans.incremental_batch import IncrementalBatch
from meristem.plans.queries import staged_layer_build
from meristem.plans.watermark import WatermarkLoad
from meristem.quality.checks import DataQualityError
from meristem.quality.gate import enforce
from meristem.quality.queries import quality_gate
from meristem.sources.csv_files import (
    DATE_FORMAT_SETTING,
    CsvInbox,
    CsvOptions,
    HeaderMismatch,
    publish,
)
from meristem.sources.datasets import (
    DATASET_BY_NAME,
    EVENTS,
    ORDERS,
    MissingColumnsError,
)
from meristem.streaming.events import EventFileLoad

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 200
_USER_ERRORS = (
    DataQualityError,
    FileExistsError,
    FileNotFoundError,
    HeaderMismatch,
    MissingColumnsError,
    QuestionNotUnderstood,
    UnreadableRowsError,
    UnsupportedOption,
    UnsupportedRequest,
)
# CLI options passed to every reader through the Spark session config.
_SETTINGS = {"date_format": DATE_FORMAT_SETTING, "dropped_rows": DROPPED_ROWS_SETTING}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("meristem").setLevel(logging.INFO)
    option_values = {
        key: vars(arguments).get(option) for option, key in _SETTINGS.items()
    }
    settings = {key: value for key, value in option_values.items() if value}
    try:
        with configured(_get_spark_session(), settings) if settings else nullcontext():
            arguments.command(arguments)
    except _USER_ERRORS as exc:
        print(f"meristem: {exc}", file=sys.stderr)
        return 1
    return 0


def _batch(arguments: argparse.Namespace) -> None:
    """Build, validate and publish the six tables from a directory of CSV sources."""
    job = batch.run_strict_batch if arguments.strict else batch.run_batch
    csv_options = CsvOptions(arguments.quoted_line_breaks)
    published = job(
        _get_spark_session(),
        arguments.source_dir,
        arguments.output_dir,
        arguments.format,
        csv_options,
    )
    _show(batch.control_totals(published))


def _increment(arguments: argparse.Namespace) -> None:
    """Incrementally update the batch job's six stored tables from one delivery of CSV sources."""
    job = IncrementalBatch(_get_spark_session(), arguments.output_dir)
    job.apply(arguments.delivery_dir, arguments.number)
    _show(batch.control_totals(job.read()))


def _stage(arguments: argparse.Namespace) -> None:
    """Materialize the staging layer in a new data directory to speed up reports."""
    _show(
        staged_layer_build(
            _get_spark_session(), arguments.data_dir, arguments.layer_dir
        )
    )


def _check(arguments: argparse.Namespace) -> None:
    """Check that all rows parse and pass the data quality gate, without writing output."""
    enforce(quality_gate(_get_spark_session(), arguments.data_dir))
    print("All checks passed")


def _sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the views stg_customers, stg_orders and stg_marketing_events."""
    spark = _get_spark_session()
    register_views(Warehouse(spark, arguments.data_dir).staged)
    _output_result(spark.sql(arguments.statement), "result", arguments)


def _metric(arguments: argparse.Namespace) -> None:
    """Compute an approved metric."""
    request = MetricRequest(arguments.metric, arguments.group_by, arguments.channel)
    _show(metric_for_channel(_get_spark_session(), arguments.data_dir, request))


def _ask(arguments: argparse.Namespace) -> None:
    """Answer a natural-language business question."""
    spark = _get_spark_session()
    data_dir = arguments.data_dir
    classifier = load_or_train_classifier(spark, data_dir, arguments.model_dir)
    request = parse_question(spark, classifier, arguments.question)
    print(
        f"Taken as {request.metric}, grouped by {request.group_by}, for {request.channel}"
    )
    _show(metric_for_channel(spark, data_dir, request))


def _load(arguments: argparse.Namespace) -> None:
    """Append source records dated after the stored watermark."""
    spark = _get_spark_session()
    dataset = DATASET_BY_NAME[arguments.dataset]
    job = WatermarkLoad(spark, arguments.store_dir, dataset)
    raw_df = Warehouse(spark, arguments.data_dir).raw(dataset)
    job.run(raw_df, arguments.strict)
    print("Run {} reached the watermark {}".format(*job.position()))
    if arguments.repair:
        _show(job.repair(raw_df).groupBy("reason").count())


def _load_events(arguments: argparse.Namespace) -> None:
    """Ingest new CSV files from a landing directory into the event fact table."""
    inbox = CsvInbox(arguments.inbox_dir, EVENTS, arguments.header)
    job = EventFileLoad(_get_spark_session(), arguments.store_dir, inbox)
    job.start(every=arguments.every).awaitTermination()


def _deliver(arguments: argparse.Namespace) -> None:
    """Apply one delivery of all three sources to the stored dimension, order fact and mart."""
    apply_delivery(
        _get_spark_session(),
        arguments.delivery_dir,
        arguments.store_dir,
        arguments.number,
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a built-in query and show or publish its result."""
    query = discover_queries()[arguments.name]
    options = parse_options(query, arguments.settings)
    _output_result(
        query(_get_spark_session(), arguments.data_dir, **options),
        arguments.name,
        arguments,
    )


def _list(arguments: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    """Describe a built-in query and list its options."""
    query = discover_queries()[arguments.name]
    print(inspect.getdoc(query), end="\n\n")
    for option in get_query_options(query).values():
        print(f"--set {option.name}=...  (default: {option.default})")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meristem", description="Growth analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *positional: str, parents=()
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    reader_parser, report_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    reader_parser.add_argument(
        "--date-format",
        help="of CSV sources: infer, or a pattern such as MM/dd/yyyy; default ISO",
    )
    report_parser.add_argument(
        "--strict",
        dest="dropped_rows",
        action="store_const",
        const=FAIL,
        default=REPORT,
        help="fail on unreadable source rows, instead of saying how many were left out",
    )
    format_kwargs = {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "format of the output",
    }
    output_parser.add_argument(
        "--output-dir", help="write the whole result to a subfolder of this one"
    )
    output_parser.add_argument("--format", **format_kwargs)
    number_kwargs = {"type": int, "help": "a delivery with a known number is skipped"}

    subparser = add_command(
        "batch", _batch, "source_dir", "output_dir", parents=[reader_parser]
    )
    subparser.add_argument(
        "--strict", action="store_true", help="stop at the first bad row"
    )
    subparser.add_argument("--format", **format_kwargs)
    subparser.add_argument(
        "--quoted-line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether fields may hold line breaks; by default each file is looked at",
    )
    subparser = add_command(
        "increment", _increment, "delivery_dir", "output_dir", parents=[reader_parser]
    )
    subparser.add_argument("number", **number_kwargs)
    add_command("stage", _stage, "data_dir", "layer_dir", parents=[reader_parser])
    add_command("check", _check, "data_dir", parents=[reader_parser]).set_defaults(
        dropped_rows=FAIL
    )
    add_command(
        "sql",
        _sql,
        "data_dir",
        "statement",
        parents=[reader_parser, report_parser, output_parser],
    )
    subparser = add_command(
        "metric",
        _metric,
        "data_dir",
        "metric",
        "group_by",
        parents=[reader_parser, report_parser],
    )
    subparser.add_argument("--channel", default=ALL_CHANNELS)
    subparser = add_command(
        "ask", _ask, "data_dir", "question", parents=[reader_parser, report_parser]
    )
    subparser.add_argument(
        "--model-dir", help="where to keep the classifier for later questions"
    )
    subparser = add_command(
        "load", _load, "data_dir", "store_dir", parents=[reader_parser]
    )
    subparser.add_argument("--dataset", choices=DATASET_BY_NAME, default=ORDERS.name)
    subparser.add_argument(
        "--strict", action="store_true", help="fail on unreadable rows"
    )
    subparser.add_argument(
        "--repair", action="store_true", help="also add late and undated rows"
    )
    subparser = add_command(
        "load-events", _load_events, "inbox_dir", "store_dir", parents=[reader_parser]
    )
    subparser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    subparser.add_argument(
        "--header",
        type=lambda line: line.split(","),
        help="the files' header line; by default the required columns and received_at",
    )
    subparser = add_command(
        "deliver", _deliver, "delivery_dir", "store_dir", parents=[reader_parser]
    )
    subparser.add_argument("number", **number_kwargs)
    subparser = add_command(
        "query", _query, parents=[reader_parser, report_parser, output_parser]
    )
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option of the query; the describe command lists them",
    )
    add_command("list", _list)
    add_command("describe", _describe).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("meristem").getOrCreate()


def _output_result(result: DataFrame, name: str, arguments: argparse.Namespace) -> None:
    if arguments.output_dir:
        publish(result, f"{arguments.output_dir}/{name}", arguments.format)
    else:
        _show(result)
        log.info(
            "At most %d rows are shown; --output-dir writes them all", _MAX_DISPLAY_ROWS
        )


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
