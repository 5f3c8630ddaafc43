"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline import plans
from tripline.operators.checks import ChecksFailed
from tripline.plans.api import loading, products, rides, transit
from tripline.plans.ingest import (
    audited,
    conformed,
    conversion,
    curated,
    database_loads,
    drift,
    fingerprints,
    maintenance,
)
from tripline.plans.models import documents, durations
from tripline.plans.reports import for_hire, operations, revenue
from tripline.plans.retail import invoices
from tripline.plans.stations import loads
from tripline.plans.streams import (
    counts,
    landing,
    matches,
    publishing,
    sessions,
    windows,
)
from tripline.plans.warehouse import build, dimensions, fact, staging
from tripline.plans.warehouse.fact import WarehouseInputs
from tripline.session import build_session
from tripline.sources.database import Database
from tripline.sources.dataset import run_sql
from tripline.sources.pages import read_response_files
from tripline.sources.tables import ParquetTable
from tripline.sources.text_files import read_csv
from tripline.sources.uploads import Uploads
from tripline.streaming.runs import StreamRun, await_queries
from tripline.streaming.sinks import LiveTable
from tripline.streaming.topics import FolderTopic, KafkaTopic, Topic

log = logging.getLogger(__name__)

Job = Callable[..., object]

JOBS: tuple[Job, ...] = (
    run_sql,
    database_loads.load_csv_trips,
    database_loads.load_green_and_zones,
    database_loads.best_zone_per_day,
    database_loads.query_database,
    database_loads.monthly_borough_flows,
    conversion.convert_months,
    fingerprints.merge_month,
    fingerprints.backfill_months,
    fingerprints.merge_external_months,
    audited.ingest_with_audit,
    audited.roll_back_files,
    drift.infer_column_types,
    drift.load_drifted_uploads,
    curated.build_curated_trips,
    conformed.ingest_conformed,
    conformed.build_daily_payments,
    maintenance.replace_time_range,
    maintenance.cluster_by_dropoff_day,
    build.build_warehouse,
    fact.merge_recent_trips,
    staging.stage_for_hire_trips,
    dimensions.update_zone_history,
    revenue.write_location_revenue,
    revenue.compare_hourly_revenue,
    revenue.reduce_hourly_revenue,
    for_hire.code_high_volume_trips,
    operations.dashboard_panels,
    invoices.split_export,
    invoices.export_revenue,
    loading.load_resources,
    loading.load_generated,
    rides.load_rides,
    rides.pull_rides,
    rides.append_new_rides,
    products.reduce_products,
    transit.load_forecasts,
    loads.load_stations,
    loads.load_properties,
    loads.update_station_history,
    publishing.publish_rides,
    publishing.publish_avro,
    landing.show_rides,
    landing.land_rides,
    landing.land_green_rides,
    landing.land_versioned_rides,
    landing.land_rides_in_database,
    landing.route_by_amount,
    landing.watch_landing_folder,
    windows.keep_window_revenue,
    windows.send_closed_windows,
    counts.count_vendors_and_payments,
    counts.count_vendor_rides,
    counts.count_every_ride,
    counts.keep_window_counts,
    sessions.keep_payment_sessions,
    sessions.keep_route_streaks,
    matches.publish_matches,
    durations.predict_durations,
    durations.train_and_evaluate,
    documents.store_embeddings,
    documents.answer_questions,
)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, unless the path ends in ``.csv`` (string columns) or ``.json`` (API pages)."""
    if path.endswith((".csv", ".csv.gz")):
        df = read_csv(spark, path, infer_types=False)
        return df.toDF(*(name.lower() for name in df.columns))
    return (
        read_response_files(spark, path)
        if path.endswith(".json")
        else spark.read.parquet(path)
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from ``kafka://servers/name``, or from ``folder#name`` for a Parquet log."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name)
    folder, _, name = address.rpartition("#")
    if not folder:
        raise ValueError(
            f"a topic is kafka://servers/name or folder#name, not {address!r}"
        )
    return FolderTopic(spark, folder, name)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``5min`` or ``1 hour``."""
    return pd.Timedelta(text).to_pytimedelta()


def start_point(text: str) -> str | datetime:
    """Parse a stream's starting position: ``earliest``, ``latest`` or an ISO record timestamp."""
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def pair(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument."""
    name, value = text.split("=", 1)
    return name, value


# Parameter type -> (metavar, function that parses the argument string).
_VALUE_PARSERS = {
    str: ("TEXT", str),
    int: ("N", int),
    float: ("NUMBER", float),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("TIME", datetime.fromisoformat),
    timedelta: ("SPAN", duration),
    Callable: ("MODULE:NAME", pkgutil.resolve_name),
}

# Parameter type -> (metavar, factory), for types that require a SparkSession.
_INPUT_OPENERS = {
    DataFrame: ("PATH", open_table),
    Topic: ("TOPIC", open_topic),
    Database: ("JDBC_URL", Database),
    Uploads: ("FOLDER", Uploads.from_folder),
    WarehouseInputs: ("DATA_DIR", WarehouseInputs.read),
}


def data_folder_jobs() -> Iterator[Job]:
    """Discover the public jobs in ``plans`` that take only ``spark`` and ``data_dir``."""
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                job.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(job).parameters) == [
                "spark",
                "data_dir",
            ]:
                yield job


def _is_cli_type(hint: object) -> bool:
    base_type = typing.get_origin(hint) or hint
    if base_type in (Sequence, Mapping):
        return typing.get_args(hint)[0] is str
    return base_type in (
        bool,
        SparkSession,
        StreamRun,
        *_VALUE_PARSERS,
        *_INPUT_OPENERS,
    )


def _get_cli_parameters(job: Job) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield each parameter with its base type: the first non-None union member, unsubscripted.

    Optional parameters of types the CLI does not support are skipped and keep their defaults.
    """
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        hint = hints[name]
        if isinstance(hint, UnionType):
            hint = next(
                member for member in typing.get_args(hint) if member is not NoneType
            )
        if _is_cli_type(hint) or parameter.default is parameter.empty:
            yield parameter, typing.get_origin(hint) or hint


def _add_stream_options(subparser: argparse.ArgumentParser) -> None:
    add = subparser.add_argument
    add("--checkpoint", required=True, metavar="FOLDER", help="the same folder resumes")
    add("--every", help="trigger interval; default: stop when caught up")
    add(
        "--start",
        type=start_point,
        default="earliest",
        help="earliest, latest or a time",
    )
    add(
        "--partitions",
        type=int,
        metavar="N",
        help="state partitions; default: the session's",
    )


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter, param_type in _get_cli_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        required = parameter.default is parameter.empty
        kwargs = {"required": required, "default": argparse.SUPPRESS}
        if not required:
            kwargs["help"] = (
                f"default: {getattr(parameter.default, '__name__', parameter.default)}"
            )
        if param_type is StreamRun:
            _add_stream_options(subparser)
        elif param_type is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **kwargs
            )
        elif param_type is Sequence:
            subparser.add_argument(flag, nargs="*", **kwargs)
        elif param_type is Mapping:
            subparser.add_argument(
                flag, nargs="*", type=pair, metavar="NAME=VALUE", **kwargs
            )
        elif param_type in _INPUT_OPENERS:
            subparser.add_argument(
                flag, metavar=_INPUT_OPENERS[param_type][0], **kwargs
            )
        elif param_type is not SparkSession:
            subparser.add_argument(
                flag,
                metavar=_VALUE_PARSERS[param_type][0],
                type=_VALUE_PARSERS[param_type][1],
                **kwargs,
            )
    if typing.get_type_hints(job)["return"] is DataFrame:
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )


def build_parser(jobs: Sequence[Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all trip data jobs."""
    parser = argparse.ArgumentParser(prog="tripline", description="Run one Spark job.")
    parser.add_argument(
        "--master", help="default: as given to spark-submit, else local"
    )
    parser.add_argument(
        "--conf", action="append", type=pair, default=[], metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs or (*JOBS, *data_folder_jobs()):
        docstring = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.partition("\n\n")[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    arguments = {}
    for parameter, param_type in _get_cli_parameters(options.job):
        name = parameter.name
        if param_type is SparkSession:
            arguments[name] = spark
        elif param_type is StreamRun:
            arguments[name] = StreamRun(
                options.checkpoint, options.every, options.start, options.partitions
            )
        elif name in options and param_type in _INPUT_OPENERS:
            arguments[name] = _INPUT_OPENERS[param_type][1](
                spark, getattr(options, name)
            )
        elif name in options:
            value = getattr(options, name)
            arguments[name] = dict(value) if param_type is Mapping else value
    return arguments


def _handle_result(result: object, output_path: str | None) -> None:
    """Await streaming queries, show or save a DataFrame, and print any other result."""
    match result:
        case DataFrame() if output_path:
            result.write.parquet(output_path)
        case DataFrame():
            result.show(truncate=40)
        case ParquetTable():
            print(f"{result.path}: {result.read().count()} rows")
        case StreamingQuery():
            await_queries(result)
        case LiveTable() | landing.Landing():
            await_queries(result.query)
        case [StreamingQuery(), *_]:
            await_queries(*result)
        case dict():
            for name, value in result.items():
                print(
                    f"{name}: {value.count() if isinstance(value, DataFrame) else value} rows"
                )
        case _ if result is not None:
            print(result)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if a data quality check stopped it, else 0."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.job.__name__, options.master, dict(options.conf)
    )
    try:
        _handle_result(
            options.job(**_build_job_arguments(spark, options)),
            getattr(options, "save", None),
        )
    except ChecksFailed as error:
        log.error("%s", error)
        return 1
    return 0
