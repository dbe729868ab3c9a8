"""Run imputation, the database load and reports as a single resumable job.

On completion, each stage writes a marker containing the input fingerprint. A rerun skips the stage only if that marker
still matches, all of its outputs are fully written, and no upstream stage had to run.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.imputation.comparison import METHODS
from lacuna.jobs.database import (
    REPORTS,
    STORED_METHOD,
    export_reports,
    publish_database,
)
from lacuna.jobs.imputation import copy_name, write_completed_copies
from lacuna.jobs.ingest import ingest_customer_files
from lacuna.operators.constraints import table_row_counts
from lacuna.schemas import trial
from lacuna.sources import files
from lacuna.sources.csv import read_export
from lacuna.sources.lines import read_lines
from lacuna.sources.snapshots import Snapshot
from lacuna.sources.tables import create_literal_table, read_table, table_path
from lacuna.sources.versions import VersionHistory

IMPUTE, PUBLISH, REPORT = STAGES = ("impute", "publish", "report")


def impute_and_publish(
    spark: SparkSession, source: str, output: str, stop_after: str = REPORT
) -> DataFrame:
    """Run the unfinished stages, up to and including ``stop_after``.

    Returns one row per stage output, with its stored row count (``rows``) and whether it was ``reused``.
    """
    stages = STAGES[: STAGES.index(stop_after) + 1]
    fingerprint = _fingerprint(read_lines(spark, source))
    num_finished = len(
        list(
            takewhile(
                lambda stage: _is_finished(spark, output, stage, fingerprint), STAGES
            )
        )
    )

    @cache
    def load_records() -> DataFrame:
        return ingest_customer_files(spark, source, output).select(
            "customer_id", *trial.FEATURES
        )

    def read_output_table(name: str) -> DataFrame:
        return read_table(spark, output, name)

    stage_runners = {
        IMPUTE: lambda: write_completed_copies(load_records(), "customer_id", output),
        PUBLISH: lambda: publish_database(
            load_records(),
            {STORED_METHOD: read_output_table(copy_name(STORED_METHOD))},
            output,
        ),
        REPORT: lambda: export_reports(Snapshot.open(spark, output).stored, output),
    }
    # Invalidate in reverse order, so an interruption cannot leave a stage marked finished after an invalidated one.
    for stage in reversed(STAGES[num_finished:]):
        files.write_text(spark, _get_marker_path(output, stage), "unfinished")
    for stage in stages[num_finished:]:
        stage_runners[stage]()
        files.write_text(spark, _get_marker_path(output, stage), fingerprint)

    manifest_rows, output_tables = [], {}
    for index, stage in enumerate(stages):
        stage_outputs = _read_stage_outputs(spark, output, stage)
        manifest_rows += [(stage, name, index < num_finished) for name in stage_outputs]
        output_tables.update(stage_outputs)
    row_counts = table_row_counts(output_tables).withColumnRenamed(
        "table_name", "output"
    )
    manifest_df = create_literal_table(
        spark, manifest_rows, "stage string, output string, reused boolean"
    )
    return manifest_df.join(row_counts, "output").select(
        "stage", "output", "rows", "reused"
    )


def _get_output_paths(spark: SparkSession, output: str, stage: str) -> dict[str, str]:
    if stage == IMPUTE:
        return {method: table_path(output, copy_name(method)) for method in METHODS}
    if stage == REPORT:
        return {name: f"{output}/{report.folder}" for name, report in REPORTS.items()}
    version = VersionHistory(spark, output).open()
    return {table: table_path(version.folder, table) for table in trial.CONSTRAINTS}


def _read_stage_outputs(
    spark: SparkSession, output: str, stage: str
) -> Mapping[str, DataFrame]:
    if stage == PUBLISH:
        return Snapshot.open(spark, output)
    read = partial(read_export, spark) if stage == REPORT else spark.read.parquet
    return {
        name: read(path)
        for name, path in _get_output_paths(spark, output, stage).items()
    }


def _get_marker_path(output: str, stage: str) -> str:
    return f"{output}/_stages/{stage}"


def _is_finished(
    spark: SparkSession, output: str, stage: str, fingerprint: str
) -> bool:
    marker_matches = (
        files.read_text(spark, _get_marker_path(output, stage)) == fingerprint
    )
    if (
        not marker_matches
        or stage == PUBLISH
        and not VersionHistory(spark, output).numbers()
    ):
        return False
    return all(
        files.is_complete(spark, path)
        for path in _get_output_paths(spark, output, stage).values()
    )


def _fingerprint(lines: DataFrame) -> str:
    """Compute a content digest that is independent of row order, layout and modification times."""
    count, digest = lines.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{count} lines, digest {digest}\n"
