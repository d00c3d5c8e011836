"""Tests for the saved report classifier: its stages as an MLlib pipeline, and scoring from saved artifacts alone."""

import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel

from foldsmith.plans.reports.features import (
    REPORT_FEATURES,
    LevelEncoder,
    ReportAnalyser,
    TfIdfComponents,
    report_feature_table,
)
from foldsmith.plans.reports.inputs import read_lexicon, read_reports
from foldsmith.plans.reports.keywords import KeywordFlags
from foldsmith.sources.tables import read_table
from tests.support import assert_close_by_key, read_report

pytestmark = pytest.mark.slow
SORT_COLUMNS = ["source", "row_key"]


def test_reloaded_mllib_pipeline_reproduces_feature_table(spark, tiny_dir, tmp_path):
    reports_df = read_reports(spark, tiny_dir)
    lexicon = read_lexicon(spark, tiny_dir)
    analyser = ReportAnalyser(lexicon, read_table(spark, tiny_dir, "keyword_lists"))
    stages = [LevelEncoder(), analyser, KeywordFlags(lexicon), TfIdfComponents()]
    Pipeline(stages=stages).fit(reports_df).save(str(tmp_path / "pipeline"))
    features_df = (
        PipelineModel.load(str(tmp_path / "pipeline"))
        .transform(reports_df)
        .select("id", "label", *REPORT_FEATURES)
    )
    assert_close_by_key(features_df, report_feature_table(spark, tiny_dir))
