"""Command-line interface with subcommands for batch jobs, streaming jobs, named queries and ad hoc SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import census, gradients, income, matrix, trip_table, trips, zones
from tallyhouse.plans import catalog
from tallyhouse.settings import create_cli_session
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.streaming import income as income_streams
from tallyhouse.streaming import trips as trip_streams
from tallyhouse.streaming.files import Stream
from tallyhouse.trips.views import register_views
from tallyhouse.trips.zones import read_zones


def _write_or_show(df: DataFrame, output: str | None, show: int) -> None:
    if output:
        write_parquet(df, output)
    else:
        df.show(show, truncate=40)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    show: int = 40,
) -> None:
    """Run a named query on a directory of tables, and write the result as Parquet or show the first rows."""
    require_disjoint_paths(spark, [f"{data_dir}/*.parquet"], [output])
    _write_or_show(catalog()[name](spark, data_dir), output, show)


def explain(
    spark: SparkSession, name: str, data_dir: str, mode: str = "formatted"
) -> None:
    """Print a named query's schema and execution plan. Any upstream model fitting and writes still run."""
    df = catalog()[name](spark, data_dir)
    df.printSchema()
    df.explain(mode)


def ask(
    spark: SparkSession,
    statement: str,
    trips: str,
    zones: str,
    output: str | None = None,
    show: int = 40,
) -> None:
    """Run a SQL statement on the clean_trips and zones views, and write the result or show the first rows."""
    require_disjoint_paths(spark, [trips, zones], [output])
    register_views(spark.read.parquet(trips), read_zones(spark, zones))
    _write_or_show(spark.sql(statement), output, show)


COMMANDS: tuple[Callable, ...] = (
    query,
    explain,
    ask,
    trips.publish_borough_summary,
    trips.publish_quick_summary,
    trips.export_zone_revenue,
    trips.store_clean_trips,
    trips.quarantine_trips,
    trips.archive_by_day,
    trips.merge_into_daily_summary,
    trip_table.compact_trip_files,
    trip_table.restate_zones,
    zones.create_zone_lookup,
    zones.merge_zone_file,
    census.ingest_census_files,
    census.prepare_census,
    census.quarantine_census_lines,
    income.evaluate_logistic,
    income.evaluate_forest,
    income.compare_models,
    income.release_income_model,
    income.train_income_model,
    income.score_intake,
    gradients.sum_gradients,
    matrix.generate_matrix,
    matrix.classify_matrix,
    trip_streams.follow_clean_trips,
    trip_streams.follow_borough_summary,
    trip_streams.follow_hourly_zone_demand,
    trip_streams.follow_filter_loss,
    income_streams.follow_income_scores,
)


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each of the command's parameters after the SparkSession."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
            continue
        types = (parameter.annotation, *get_args(parameter.annotation))
        is_required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            option,
            type=next(
                (
                    numeric_type
                    for numeric_type in (int, float)
                    if numeric_type in types
                ),
                str,
            ),
            required=is_required,
            default=None if is_required else parameter.default,
            choices=(
                catalog()
                if command in (query, explain) and parameter.name == "name"
                else None
            ),
            metavar=parameter.name.upper(),
        )


def build_parser(
    commands: Sequence[Callable] = COMMANDS, program: str = "tallyhouse"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Each must take a SparkSession as its first argument."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these commands on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_help = "\n".join(
        [
            "queries:",
            *(
                f"  {name:34}{_get_help_summary(func)}"
                for name, func in catalog().items()
            ),
        ]
    )
    for command in commands:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_help_summary(command).replace("%", "%%"),
            description=inspect.getdoc(command),
            epilog=query_help if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    *,
    commands: Sequence[Callable] = COMMANDS,
    program: str = "tallyhouse",
) -> None:
    """Parse the arguments and run the selected command, reusing ``spark`` if provided. Job reports are logged."""
    options = vars(build_parser(commands, program).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = command(
        spark or create_cli_session(f"{program} {command.__name__}"), **options
    )
    if isinstance(result, Stream):
        result.query.awaitTermination()
