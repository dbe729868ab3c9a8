"""End-to-end job tests, from CSV input files to the outputs written to disk."""

import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from lacuna.__main__ import main
from lacuna.jobs import database, resumable
from lacuna.jobs.missingness import run_missingness_analysis
from lacuna.operators.constraints import ConstraintViolation
from lacuna.plans import files, files_sql, inputs, whole_jobs_sql
from lacuna.schemas import trial
from lacuna.sources.snapshots import Snapshot
from lacuna.sources.tables import read_table, table_path
from tests.compare import run_sql
from tests.support import exported, to_sorted_pandas, collect_tuples
from tests.tables import derive_tables


def write_files(lines: pd.DataFrame, file_names: pd.Series, output_dir: Path) -> str:
    for file_name, file_lines in lines.groupby(file_names):
        (output_dir / file_name).parent.mkdir(exist_ok=True)
        (output_dir / file_name).write_text(
            "\n".join(file_lines.sort_values("line_no").line_text) + "\n",
            encoding="utf-8",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def customer_files(small_tables, tmp_path_factory) -> str:
    lines = pd.read_parquet(table_path(small_tables, inputs.CUSTOMER_LINES_TABLE))
    return write_files(lines, lines.file_name, tmp_path_factory.mktemp("customers"))


@pytest.fixture(scope="module")
def station_files(small_tables, tmp_path_factory) -> str:
    lines = pd.read_parquet(table_path(small_tables, inputs.CLIMATE_LINES_TABLE))
    file_names = (
        lines.station_id.astype(str) + "/Weather" + lines.split.str.title() + ".csv"
    )
    return write_files(lines, file_names, tmp_path_factory.mktemp("stations"))


@pytest.fixture(scope="module")
def records(small_tables) -> pd.DataFrame:
    return (
        run_sql(files_sql.INGEST_INTERVENTION_CSV, small_tables)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


def test_schema_inference_preserves_well_formed_rows(spark, medium_tables, tmp_path):
    ingested = to_sorted_pandas(files.ingest_inferred_csv(spark, medium_tables))
    dedup_headers_sql = "FROM source QUALIFY line_no = 1 OR line_text <> min_by(line_text, line_no) OVER (PARTITION BY file_name)"
    deduplicated_tables = derive_tables(
        medium_tables, {inputs.CUSTOMER_LINES_TABLE: dedup_headers_sql}, tmp_path
    )
    for name, roles in (
        run_sql(files_sql.INFER_CSV_ROLES, deduplicated_tables)
        .to_pandas()
        .groupby("column_name")
    ):
        assert (ingested[name].dtype == float) == (roles.role == "numeric").all()
        assert ingested[name].isna().sum() == roles.missing_count.sum()
        assert (
            ingested[name].count() == roles.numeric_count.sum() + roles.text_count.sum()
        )


def test_climate_commands_write_reports_and_overwrite_on_rerun(
    spark, station_files, small_tables, tmp_path
):
    for command in ("screening", "smoothing", "smoothing"):
        main([command, station_files, str(tmp_path)])
    readings = (
        run_sql(files_sql.INGEST_CLIMATE_CSV, small_tables)
        .to_pandas()
        .dropna(subset="date")
    )
    train = readings[readings.split == "train"]
    in_range_count = train.date.astype(str).between("2015-04-01", "2015-06-30").sum()
    expected = {
        "dataset_summary": readings.groupby(["station_id", "split"]).ngroups,
        "time_series_screening_metrics": len(
            run_sql(whole_jobs_sql.CLIMATE_SCREENING_JOB, small_tables)
        ),
        "train_trend_and_residuals": 4 * len(train),
        "train_zoom": 4 * in_range_count,
        "moving_average_metrics": len(
            run_sql(whole_jobs_sql.WIND_SMOOTHING_JOB, small_tables)
        ),
        "train_wind_speed_moving_average": len(train),
        "test_wind_speed_moving_average": len(readings) - len(train),
        "train_wind_speed_residuals": len(train),
        "train_wind_speed_zoom": in_range_count,
    }
    assert {name: len(exported(tmp_path / name)) for name in expected} == expected


def test_query_command_lists_named_queries_and_writes_results(
    spark, small_tables, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "stratified_holdout: For each incomplete feature, a 25% holdout"
        in capsys.readouterr().out
    )
    main(["query", "missing_summary", small_tables, "--output", str(tmp_path)])
    assert set(pd.read_parquet(tmp_path).feature) == set(trial.FEATURES)


def test_missingness_overview_matches_exported_reports(
    spark, customer_files, records, tmp_path
):
    overview = to_sorted_pandas(
        run_missingness_analysis(spark, customer_files, str(tmp_path)), "feature"
    )
    missing_mask = records[trial.FEATURES].isna()
    assert dict(overview.missing_count) == dict(missing_mask.sum())
    percents = [
        float(row["missing_percent"]) for row in exported(tmp_path / "missing_summary")
    ]
    assert percents == sorted(overview.missing_percent, reverse=True)
    matrix = pd.DataFrame(
        exported(tmp_path / "missingness_indicator_correlation")
    ).set_index("feature")
    assert matrix.to_numpy(float) == pytest.approx(missing_mask.corr().to_numpy())
    results = pd.DataFrame(exported(tmp_path / "missingness_model_results"))
    assert dict(
        results.roc_auc.astype(float).groupby(results.missing_feature).max()
    ) == dict(overview.best_roc_auc)
    assert exported(tmp_path / "observed_vs_missing_numeric") and exported(
        tmp_path / "observed_vs_missing_categorical"
    )
    assert (
        f"Total missing cells: {missing_mask.sum().sum()}"
        in (tmp_path / "notes.txt").read_text()
    )


def test_constraint_violation_aborts_publish_before_any_write(
    spark, small_tables, tmp_path
):
    raw_df = inputs.records(spark, small_tables).withColumnRenamed(
        "row_id", "customer_id"
    )
    with pytest.raises(ConstraintViolation, match="unknown_parent"):
        database.publish_database(
            raw_df,
            {"gbt": raw_df.withColumn("customer_id", -F.col("customer_id"))},
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
    assert (
        database.publish_database(raw_df, {"a": raw_df, "b": raw_df}, str(tmp_path))[
            trial.IMPUTED
        ].count()
        == 2 * raw_df.count()
    )


def test_imputed_csv_load_allows_duplicates_but_rejects_extra_or_malformed_records(
    spark, tmp_path
):
    # These records and their errors are synthetic test data.
    raw_path = tmp_path / "raw.csv"
    imputed_path = tmp_path / "copy.csv"
    line = '" a,""b""",B,1,2,3,4,Yes\n'
    raw_path.write_text("header\nA\nA\n")

    def load_imputed(*lines: str) -> dict:
        imputed_path.write_text("".join(["header\n", *lines]))
        return database.load_database(
            spark, str(raw_path), str(imputed_path), str(tmp_path / "out")
        )

    assert collect_tuples(
        load_imputed(line, line)[trial.IMPUTED].select("customer_id", "group_name")
    ) == [(1, ' a,"b"'), (2, ' a,"b"')]
    assert collect_tuples(
        load_imputed('"a\r\n\nb"\n', line)[trial.IMPUTED].select("group_name")
    ) == [(' a,"b"',), ("a\r\n\nb",)]
    with pytest.raises(ConstraintViolation, match="unknown_parent"):
        load_imputed(line, line, line)
    with pytest.raises(ValueError, match="Line 2 .* bad sales_before"):
        load_imputed("A,B,many\n", line)


def test_sql_export_preserves_order_and_is_read_only(spark, small_tables, tmp_path):
    database_dir = str(tmp_path / "database")
    report_dir = tmp_path / "report"
    raw_df = inputs.records(spark, small_tables).withColumnRenamed(
        "row_id", "customer_id"
    )
    database.publish_database(raw_df, {"a": raw_df, "b": raw_df}, database_dir)
    main(
        [
            "sql",
            database_dir,
            "SELECT method_name FROM imputation_methods ORDER BY 1 DESC;",
            str(report_dir),
        ]
    )
    assert exported(report_dir) == [{"method_name": "b"}, {"method_name": "a"}]
    overwrite_sql = "INSERT OVERWRITE customers SELECT 1, 'a', 'b'"
    for statement in (
        overwrite_sql,
        f"WITH one AS (SELECT 1) {overwrite_sql}",
        f"SELECT 1); {overwrite_sql} --",
        "DROP VIEW v",
    ):
        with pytest.raises(ParseException):
            database.export_sql(spark, database_dir, statement, str(report_dir))
    assert Snapshot.open(spark, database_dir)[trial.CUSTOMERS].count() == raw_df.count()

    edge_case_sql = "SELECT method_name, NULL AS x, ';' AS y, array(method_id) z FROM imputation_methods ORDER BY 1; -- all"
    database.export_sql(spark, database_dir, edge_case_sql, str(report_dir))
    assert exported(report_dir)[0] == {
        "method_name": "a",
        "x": "",
        "y": ";",
        "z": "[1]",
    }
    duplicate_columns_sql = "SELECT * FROM imputation_methods a JOIN imputation_methods b ON a.method_id = b.method_id"
    assert (
        database.export_sql(
            spark, database_dir, duplicate_columns_sql, str(report_dir)
        ).count()
        == len(exported(report_dir))
        == 2
    )


def test_exported_reports_are_sorted(spark, small_tables, tmp_path):
    database.export_reports(
        inputs.read_staged_tables(spark, small_tables), str(tmp_path)
    )
    report_dirs = [tmp_path / report.folder for report in database.REPORTS.values()]
    groups, segments, purchases, *spot_checks = map(exported, report_dirs)
    assert groups == sorted(groups, key=lambda row: -int(row["customers"]))
    assert segments == sorted(
        segments, key=lambda row: -float(row["avg_sales_change"] or "-inf")
    )
    assert purchases == sorted(
        purchases, key=lambda row: (row["group_name"], row["purchase_made"])
    )
    for rows in spot_checks:
        assert len(rows) == 20 and rows == sorted(
            rows, key=lambda row: int(row["customer_id"])
        )


def test_rerun_recomputes_only_incomplete_or_stale_stages(
    spark, customer_files, records, tmp_path, monkeypatch
):
    source = shutil.copytree(customer_files, tmp_path / "in")
    output = tmp_path / "out"

    def run_job(**options) -> pd.DataFrame:
        return to_sorted_pandas(
            resumable.impute_and_publish(spark, str(source), str(output), **options),
            "stage",
            "output",
        )

    def get_reused_stages(outputs: pd.DataFrame) -> set[str]:
        return {stage for stage, _ in outputs.index[outputs.reused]}

    def publish_partially_then_fail(raw_df, imputed_dfs, database_dir):
        database.publish_database(
            raw_df.limit(0), {"gbt": imputed_dfs["gbt"].limit(0)}, database_dir
        )
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(resumable, "publish_database", publish_partially_then_fail)
        run_job()
    resumed = run_job()
    assert len(resumed) == 12 and get_reused_stages(resumed) == {"impute"}
    assert sorted(resumed.rows[["impute", "publish"]]) == [1] + [len(records)] * 6

    (output / database.REPORTS["query_3"].folder / "_SUCCESS").unlink()
    assert get_reused_stages(run_job()) == {"impute", "publish"}

    (source / "late.csv").write_text("header\nControl,Budget,1,2,3,4,Yes\n")
    recomputed = run_job(stop_after="impute")
    assert not recomputed.reused.any() and set(recomputed.rows) == {len(records) + 1}
    assert get_reused_stages(run_job()) == {"impute"}
