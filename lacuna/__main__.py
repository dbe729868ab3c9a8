"""CLI entry point. Run ``python -m lacuna JOB ...``, or ``spark-submit`` this file with the package on its path."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, StringType

from lacuna.functions.dates import DATE_FORMATS
from lacuna.jobs.climate import (
    run_climate_pair,
    run_climate_screening,
    run_wind_smoothing,
)
from lacuna.jobs.database import (
    database_changes,
    database_profile,
    export_sql,
    restore_database,
    run_customer_database,
)
from lacuna.jobs.imputation import run_imputation_evaluation
from lacuna.jobs.missingness import run_missingness_analysis
from lacuna.jobs.partner_files import ingest_dated_files, split_records
from lacuna.jobs.resumable import STAGES, impute_and_publish
from lacuna.jobs.stored_classifiers import apply_classifiers, fit_classifiers
from lacuna.jobs.stored_imputer import apply_imputer, fit_imputer
from lacuna.plans.catalog import named_queries, run_query
from lacuna.schemas import climate, trial
from lacuna.session import build_session

MAX_DISPLAY_ROWS = 40
ARGUMENTS = {
    "source": "a CSV file, a folder of them, or a .parquet table of numbered lines",
    "output": "the folder for the results; those of an earlier run are replaced",
    "train": "the CSV file of the training period, or a folder of its parts",
    "test": "the CSV file of the test period, or a folder of its parts",
    "database": "the output folder of the database job",
    "sql": "a query over " + ", ".join(trial.CONSTRAINTS),
    "table": "the Parquet table to learn from",
    "key": "its unique integer column",
    "imputer": "the folder of the stored models",
    "classifiers": "the location of the stored classifiers",
    "records": "the Parquet table to score",
}


def column_types(declaration: str) -> dict[str, DataType]:
    """Parse a declaration such as ``Sales=double,Zip=string`` into a mapping of column name to Spark type."""
    supported_types = {"double": DoubleType(), "string": StringType()}
    pairs = [item.rpartition("=") for item in declaration.split(",")]
    if any(type_name not in supported_types for *_, type_name in pairs):
        raise argparse.ArgumentTypeError(
            "expected HEADING=double or HEADING=string, separated by commas"
        )
    return {
        column_name: supported_types[type_name] for column_name, _, type_name in pairs
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job function's parameter names."""
    parser = argparse.ArgumentParser(
        prog="lacuna", description="Diagnose and fill gaps, and smooth time series."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable[..., DataFrame], summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        for argument in arguments or ("source", "output"):
            command.add_argument(argument, help=ARGUMENTS[argument])
        command.set_defaults(job=job)
        return command

    for subparser in (
        add_job(
            "missingness",
            run_missingness_analysis,
            "Report where values are missing and what predicts that.",
        ),
        add_job(
            "imputation",
            run_imputation_evaluation,
            "Complete the records by three methods and rank them.",
        ),
    ):
        subparser.add_argument(
            "--infer-schema",
            dest="schema",
            action="store_const",
            const=None,
            default=trial.RECORD_SCHEMA,
            help="take the columns from the files instead of expecting those of the customer trial",
        )
        subparser.add_argument(
            "--types",
            type=column_types,
            help="with --infer-schema, e.g. Sales=double,Zip=string",
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
    database = add_job(
        "database",
        run_customer_database,
        "Load raw and completed records into keyed tables and report.",
    )
    database.add_argument(
        "--completed-copy",
        required=True,
        help="a copy from the imputation job, as CSV or .parquet",
    )
    changes = add_job(
        "changes",
        database_changes,
        "Store and count what a load changed.",
        "database",
        "output",
    )
    changes.add_argument(
        "--since", type=int, help="the load to compare with, by default the one before"
    )
    for subparser in (
        changes,
        add_job(
            "sql",
            export_sql,
            "Export a query over the published tables as CSV.",
            "database",
            "sql",
            "output",
        ),
        add_job(
            "tables",
            database_profile,
            "Show the size and gaps of the published tables.",
            "database",
        ),
    ):
        subparser.add_argument(
            "--version", type=int, help="the number of an earlier load, from 1"
        )
    restore = add_job(
        "restore",
        restore_database,
        "Make an earlier load the current one again.",
        "database",
    )
    restore.add_argument("version", type=int, help="the number of that load, from 1")
    add_job(
        "records",
        split_records,
        "Find the records of CSV files whose quoted fields hold line breaks.",
    )
    dates = add_job(
        "dates",
        ingest_dated_files,
        "Parse a date column that each file writes in a form of its own.",
    )
    dates.add_argument("--date-column", default="date", help="its heading")
    dates.add_argument(
        "--forms",
        nargs="+",
        default=DATE_FORMATS,
        help="the forms to try, such as dd/MM/yyyy",
    )
    add_job(
        "fit-classifiers",
        fit_classifiers,
        "Fit and store models of the gaps.",
        "table",
        "key",
        "classifiers",
    )
    scoring_args = ("records", "key", "classifiers", "output")
    add_job(
        "apply-classifiers",
        apply_classifiers,
        "Score records with the stored models of the gaps.",
        *scoring_args,
    )
    add_job(
        "fit-imputer",
        fit_imputer,
        "Fit a boosted model per feature and store them.",
        "table",
        "key",
        "imputer",
    )
    add_job(
        "apply-imputer",
        apply_imputer,
        "Complete customer files with stored models.",
        "source",
        "imputer",
        "output",
    )
    resumable = add_job(
        "impute-and-publish",
        impute_and_publish,
        "Impute, load and report, resuming an earlier run.",
    )
    resumable.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    screening = add_job(
        "screening", run_climate_screening, "Find each station's noisiest variable."
    )
    smoothing = add_job(
        "smoothing",
        run_wind_smoothing,
        "Smooth a variable with centred 7, 14 and 30-row averages.",
    )
    pair = add_job(
        "climate-pair",
        run_climate_pair,
        "Screen and smooth two files in row order.",
        "train",
        "test",
        "output",
    )
    for subparser in (smoothing, pair):
        subparser.add_argument(
            "--signal",
            choices=climate.VARIABLES,
            default=climate.SIGNAL,
            help="the variable to smooth",
        )
    for subparser in (screening, smoothing, pair):
        subparser.add_argument(
            "--any-dates",
            dest="date_forms",
            action="store_const",
            const=DATE_FORMATS,
            default=(),
            help="allow times, and infer each file's form among "
            + ", ".join(DATE_FORMATS),
        )

    queries = named_queries()
    query = commands.add_parser(
        "query",
        help="Run one named query over a folder of Parquet tables.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}: {function.__doc__}" for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "folder", help="the folder that holds the tables, each as <name>.parquet"
    )
    query.add_argument("--output", help="where to store the result as Parquet")
    query.set_defaults(job=run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    job(build_session(), **arguments).show(MAX_DISPLAY_ROWS, truncate=40)


if __name__ == "__main__":
    main()
