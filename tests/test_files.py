"""Tests for job outputs, including that rerunning an interrupted job does not lose, duplicate or destroy data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from foldsmith.plans.reports.keywords import refreeze_keyword_features
from foldsmith.plans.scores.users import publish_user_predictions
from foldsmith.session import session_settings
from foldsmith.sources import csv_files, folders
from foldsmith.sources.outputs import JobFolder
from foldsmith.specifications import load_specification
from tests.support import (
    assert_same_table,
    read_csv_folder,
    read_report,
    collect_sorted_rows,
    run_sql,
)


def collect_as_strings(df):
    return sorted([str(value) for value in row] for row in df.collect())


def assert_csv_matches(folder: Path, expected):
    header, records = read_csv_folder(folder)
    assert (header, sorted(records)) == (expected.columns, collect_as_strings(expected))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts_df = spark.createDataFrame(
        list(enumerate([' a,"b" ', "c\r\nd\n", "\\", '\\"', "null", "#"])),
        ["id", "text"],
    )
    csv_files.write_csv(texts_df.coalesce(1), str(tmp_path / "texts"))
    assert_csv_matches(tmp_path / "texts", texts_df)
    assert collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path / "texts"), multiline=True)
    ) == collect_sorted_rows(texts_df)


def test_split_files_are_read_by_position_and_unioned(spark, tmp_path):
    (tmp_path / "train.txt").write_text('1,0,1.0,,"[1,2]",[3],p,c,"m,1",k\n')
    (tmp_path / "apply_new.txt").write_text("2,2.0,3.0,[],[],,c,m,k\n")
    assert collect_sorted_rows(
        csv_files.read_split_files(spark, str(tmp_path), csv_files.USER_FILES)
    ) == [
        (1, 0, 1.0, None, "[1,2]", "[3]", "p", "c", "m,1", "k", "train"),
        (2, None, 2.0, 3.0, "[]", "[]", None, "c", "m", "k", "test"),
    ]


def test_user_predictions_path_includes_f1(spark, tiny_dir, tmp_path):
    predictions_df = publish_user_predictions(spark, tiny_dir, str(tmp_path))
    pdf = predictions_df.toPandas()
    assert_csv_matches(
        tmp_path / f"predictions_{str(pdf.oof_f1[0])[2:]}",
        predictions_df.drop("oof_f1"),
    )
    assert read_report(tmp_path, "decision") == pytest.approx(
        {
            "out_of_fold_f1": pdf.oof_f1[0],
            "predicted_positive_share": pdf.category_id.mean(),
        }
    )


def test_refreshed_keyword_lists_are_saved(spark, odd_dir, tmp_path):
    refreeze_keyword_features(spark, odd_dir, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "keyword_lists"))
    assert_same_table(saved_df, run_sql(load_specification("label_keywords"), odd_dir))


def test_materialize_writes_to_configured_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {folders.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = folders.materialize(spark.range(3))
    assert materialized_df.inputFiles() and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_rolling_table_retains_only_latest_version(spark):
    with folders.RollingTable(spark) as table:
        first_df = table.replace(spark.range(3))
        second_df = table.replace(first_df.selectExpr("id + 1 AS id"))
        version_paths = [
            Path(df.inputFiles()[0].removeprefix("file:")).parents[1]
            for df in (first_df, second_df)
        ]
        assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)] and [
            path.exists() for path in version_paths
        ] == [False, True]
    assert not version_paths[1].exists()


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(cluster_session)


def test_failed_stage_is_rerun_and_completed_stage_is_reused(spark, tmp_path):
    def fail_after_write(output):
        output.write_table("result", spark.range(1))
        raise RuntimeError("stopped")

    job_folder = JobFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError):
        job_folder.stage("step", fail_after_write)
    assert job_folder.stage("step", lambda _: spark.range(2)).count() == 2
    assert job_folder.stage("step", fail_after_write).count() == 2
