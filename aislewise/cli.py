"""Run a job, a named query or SQL from the command line.

Each subcommand is named after its job function and exposes the function's parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs import catalogue, loads, models, reports, streams
from aislewise.jobs.sql import NamedTable, run_sql
from aislewise.plans.index import get_named_queries
from aislewise.plans.shop import ShopDataset
from aislewise.recommender.model import AlsParams
from aislewise.recommender.selection import parameter_grid
from aislewise.session import build_session
from aislewise.sources.csv_files import Locations
from aislewise.sources.feeds import FORMATS
from aislewise.sources.tables import StoredTable


def query(
    spark: SparkSession, folder: str, name: str, output: str | None = None
) -> DataFrame:
    """Run a named query over the shop tables in a folder, optionally writing to ``output``."""
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, folder)
    return StoredTable(spark, output).replace(result) if output else result


def sql(
    spark: SparkSession,
    statement: str,
    tables: Sequence[str] = (),
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run Spark SQL over named inputs and stored results, or over the shop tables in a folder."""
    if folder:
        ShopDataset(spark, folder).register_views()
    result = run_sql(spark, statement, [NamedTable.parse(table) for table in tables])
    return StoredTable(spark, output).replace(result) if output else result


COMMANDS = (
    reports.report_event_statistics,
    reports.report_property_statistics,
    reports.report_category_statistics,
    reports.report_visitor_funnel,
    reports.store_sessions,
    reports.store_bought_together,
    loads.load_events,
    loads.load_properties,
    loads.store_ratings,
    loads.merge_ratings,
    catalogue.export_root_categories,
    catalogue.export_ancestor_map,
    catalogue.export_event_features,
    catalogue.store_category_tree,
    catalogue.apply_category_changes,
    models.train_and_evaluate,
    models.fit_model,
    models.evaluate_model,
    models.refresh_model,
    models.recommend,
    models.export_recommendations,
    models.index_rating_ids,
    streams.publish_exports,
    streams.land_topics,
    streams.track_hourly_actions,
    streams.track_visitor_funnel,
    streams.track_ratings,
    streams.track_root_counts,
    streams.track_item_state,
    streams.score_events,
    streams.retrain_from_topic,
    query,
    sql,
)

OPTION_HELP = {
    "source": "where the input is",
    "format": f"how the input is kept: {', '.join(FORMATS)}; not every job takes all",
    "model": "the folder of the model's saved versions",
    "progress": "the folder in which the stream notes how far it has got",
    "every": "keep running, and look for new input this often, such as '1 minute'",
    "count": "the length of each list",
    "rank": "the length of the vectors",
    "reg_lambda": "the strength of regularisation",
    "alpha": "how fast confidence grows with the rating",
    "solver": "mllib, or split to share the pairs of a very busy id between tasks",
    "blocks": "the least number of blocks that the ratings are dealt into",
    "test_share": "the share of the pairs to keep out of every fit",
    "tables": "each as name=[feed.]format:location, such as clicks=events.csv:exports/events",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    job_kwargs = {
        parameter.name: _get_argument_value(parameter, args)
        for parameter in _get_job_parameters(args.job)
    }
    result = args.job(
        build_session(f"aislewise {args.command}", args.master), **job_kwargs
    )
    for df in result if isinstance(result, tuple) else [result]:
        if df is not None and args.show:
            df.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="aislewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="such as local[8]; leave out under spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print, or 0"
        )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def add(name: str, **kwargs) -> None:
        help_parts = [OPTION_HELP[name]] if name in OPTION_HELP else []
        if kwargs.get("default") is not None:
            help_parts.append("(default: %(default)s)")
        parser.add_argument(
            f"--{_to_kebab_case(name)}", help=" ".join(help_parts), **kwargs
        )

    hint = parameter.annotation
    nargs = "+" if hint in (Locations, Sequence[AlsParams]) else None
    if hint in (AlsParams, Sequence[AlsParams]):
        for field in fields(AlsParams):
            default = [field.default] if nargs else field.default
            add(field.name, type=type(field.default), nargs=nargs, default=default)
    elif hint == Sequence[str]:
        add(parameter.name, nargs="+", default=parameter.default)
    elif hint is bool:
        add(
            parameter.name,
            action=argparse.BooleanOptionalAction,
            default=parameter.default,
        )
    elif parameter.default is parameter.empty:
        add(parameter.name, required=True, nargs=nargs)
    else:
        add(
            parameter.name,
            type=hint if hint in (int, float) else str,
            default=parameter.default,
        )


def _get_argument_value(parameter: inspect.Parameter, args: argparse.Namespace):
    factory = {AlsParams: AlsParams, Sequence[AlsParams]: parameter_grid}.get(
        parameter.annotation
    )
    if factory is None:
        return getattr(args, parameter.name)
    return factory(*(getattr(args, field.name) for field in fields(AlsParams)))
