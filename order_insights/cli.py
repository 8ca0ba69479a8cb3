"""Command-line interface for running the file-based jobs and named plans."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from order_insights import jobs, plans
from order_insights.errors import ConvergenceError, DataError
from order_insights.modeling.evaluation import HOLDOUT_START
from order_insights.session import build_session
from order_insights.sources.csv_files import write_csv
from order_insights.sources.keyed_table import list_superseded_folders
from order_insights.sources.storage import child
from order_insights.sources.tables import write_table

logger = logging.getLogger(__name__)


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``order_insights.plans`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.ispkg
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def run_plan(
    spark: SparkSession, plan: str, data_dir: str, output_dir: str | None, as_csv: bool
) -> None:
    """Run a plan on a directory of Parquet tables, and show or write the result."""
    plan_func = get_available_plans()[plan]
    writes_files = "output_dir" in inspect.signature(plan_func).parameters
    result = (
        plan_func(spark, data_dir, output_dir)
        if writes_files
        else plan_func(spark, data_dir)
    )
    if output_dir is None:
        result.show(truncate=60)
    elif as_csv:
        write_csv(result, child(output_dir, plan), create_parent=True)
    else:
        write_table(result, child(output_dir, plan))


def list_superseded(spark: SparkSession, table_path: str) -> None:
    """Print the directories of a keyed table that its recent versions no longer reference."""
    for folder in list_superseded_folders(spark, table_path):
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, plan in get_available_plans().items():
            print(f"{name}: {_get_doc_summary(plan)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        job(build_session(), **options)
    except (ConvergenceError, DataError, OSError) as exc:
        logger.error("%s", exc)
        return 1
    return 0


class _FileNames(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        table, file_name = values
        setattr(
            namespace,
            self.dest,
            {**(getattr(namespace, self.dest) or {}), table: file_name},
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="order-insights")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    subparsers.add_parser("plans", help="List the plans.").set_defaults(job=None)

    run_parser = add_command("run", run_plan)
    run_parser.add_argument("plan", choices=get_available_plans(), metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "output_dir", nargs="?", help="gets the result, named like the plan"
    )
    run_parser.add_argument(
        "--csv", dest="as_csv", action="store_true", help="store CSV, not Parquet"
    )

    for export_parser in (
        add_command(
            "validate",
            jobs.validate_export,
            "input_dir",
            "failures_path",
            "summary_path",
        ),
        add_command("ingest", jobs.ingest_export, "input_dir", "data_dir"),
    ):
        export_parser.add_argument(
            "--file",
            dest="file_names",
            nargs=2,
            metavar=("TABLE", "NAME"),
            action=_FileNames,
            help="the name of a table's file, if it is not TABLE.csv",
        )

    add_command("profile", jobs.profile_table, "input_path", "report_dir")

    input_args = ("orders_path", "items_path", "customers_path")
    add_command("build-dataset", jobs.build_dataset, *input_args, "output_path")

    train_parser = add_command(
        "train", jobs.train, "features_path", "labels_path", "model_path"
    )
    train_parser.add_argument(
        "--holdout-start", type=date.fromisoformat, default=HOLDOUT_START
    )
    train_parser.add_argument(
        "--no-holdout",
        dest="holdout_start",
        action="store_const",
        const=None,
        help="learn from all orders",
    )
    train_parser.add_argument(
        "--safe",
        dest="also_safe",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a further column of the features that is known at approval",
    )

    add_command("score", jobs.score, "features_path", "model_path", "predictions_path")
    score_feed_args = ("feed_path", "data_dir", "model_path", "predictions_path")
    add_command("score-feed", jobs.score_feed, *score_feed_args)
    add_command("superseded", list_superseded, "table_path")
    return parser


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
