"""Command-line interface. See ``python -m sproutline --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sproutline.catalogue import QUERIES
from sproutline.models.regression import ConvergenceError
from sproutline.plans import stages
from sproutline.session import build_session
from sproutline.sources.curves import load_curves
from sproutline.sources.feeding import ingest_workbooks
from sproutline.storage import write_table
from sproutline.streaming.job import LostCheckpointError

PATH_ARGUMENTS = {
    "documents_path": "JSON file or folder of patient documents",
    "codes_path": "JSON file or folder of code documents",
    "sheet_path": "feeding and oxygen sheet: XLSX, CSV or Parquet",
    "stage_dir": "output folder of the first stage",
    "curve_dir": "folder of the eighteen curve files",
    "folder": "folder of delivered files",
    "data_dir": "folder of <table>.parquet tables",
    "output_dir": "folder for the results",
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a named query on a directory of tables and write its output to the "result" table."""
    query = QUERIES[name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, data_dir, output_dir)
        if accepts_output_dir
        else query(spark, data_dir)
    )
    return write_table(result_df, f"{output_dir}/result")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job", None)
    if job is None:
        print(
            "\n".join(
                f"{name:30}{_get_job_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sproutline").setLevel(logging.INFO)
    try:
        job(SparkSession.getActiveSession() or build_session(), **options)
    except (
        FileNotFoundError,
        LostCheckpointError,
        ConvergenceError,
        stages.IncompleteStageError,
    ) as exc:
        raise SystemExit(f"sproutline: {exc}") from exc


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sproutline", description="Growth analytics for preterm infants."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=_get_job_summary(job)
        )
        subparser.set_defaults(job=job)
        if job is run_query:
            subparser.add_argument(
                "name", choices=QUERIES, metavar="name", help='see the command "list"'
            )
        for parameter in inspect.signature(job).parameters:
            if parameter in PATH_ARGUMENTS:
                subparser.add_argument(parameter, help=PATH_ARGUMENTS[parameter])
        return subparser

    add_command("normalise", stages.normalise)
    for stage_parser in (
        add_command("annotate", stages.annotate),
        add_command("run", stages.run_both_stages),
    ):
        stage_parser.add_argument(
            "--last-week", type=int, help="ignore measurements after this week of age"
        )
        stage_parser.add_argument(
            "--leave-uncovered-unlabelled",
            dest="uncovered_as_outlier",
            action="store_false",
            help="give weeks without a curve row null labels instead of outlier_pos",
        )
        for curve_type, unit in (("deviation", "kg"), ("percentile", "g")):
            help_text = f"unit of weight in the {curve_type} files (default: {unit})"
            stage_parser.add_argument(
                f"--{curve_type}-unit",
                choices=("g", "kg"),
                default=unit,
                help=help_text,
            )
    add_command("load-curves", load_curves)
    add_command("ingest-workbooks", ingest_workbooks)
    add_command("query", run_query)
    subparsers.add_parser("list", help="Name and describe the queries.")
    return parser


if __name__ == "__main__":
    main()
