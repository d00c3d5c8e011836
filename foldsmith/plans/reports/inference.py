"""Batch inference on reports and their standards with user-supplied pretrained text models."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.lists import WINDOW_LENGTH
from foldsmith.functions.text import text_or_empty
from foldsmith.functions.vectors import cosine_similarity
from foldsmith.models.pretrained import TextModel
from foldsmith.operators.lookup import collect_small
from foldsmith.sources import folders
from foldsmith.sources.tables import read_table

__all__ = ["apply_pretrained_models"]

# File names in the `text_model_files` table, one per row.
MODEL_FILES = ("encoder.onnx", "classifier.onnx", "tokenizer.json")


def apply_pretrained_models(
    spark: SparkSession,
    data_dir: str,
    encoder_file: str | None = None,
    classifier_file: str | None = None,
    tokenizer_file: str | None = None,
    window: int = WINDOW_LENGTH,
) -> DataFrame:
    """Return each report's sentence embeddings and their cosine similarity, its classifier score, or both.

    The models are ONNX files that accept at most `window` token IDs. Each uses `tokenizer_file`, falling back to the
    `tokenizer.json` in its directory. If neither model is given, all three files come from the `text_model_files` table.
    `n_tokens` and `n_windows` are computed from the report's text using the last model applied.
    """
    if not (encoder_file or classifier_file):
        encoder_file, classifier_file, tokenizer_file = _write_model_files(
            read_table(spark, data_dir, "text_model_files")
        )
    reports = inputs = read_table(spark, data_dir, "hazard_reports").select(
        "id", "level_4", "content"
    )
    for model_file, apply_model in (
        (encoder_file, embed_reports),
        (classifier_file, score_reports),
    ):
        if model_file:
            default_tokenizer_file = posixpath.join(
                posixpath.dirname(model_file), MODEL_FILES[-1]
            )
            model = TextModel.from_onnx(
                spark, model_file, tokenizer_file or default_tokenizer_file, window
            )
            reports = apply_model(reports, model)
    content = text_or_empty("content")
    count_cols = model.count(content).alias("n_tokens"), F.size(
        model.cut(content)
    ).alias("n_windows")
    return reports.select("id", *count_cols, *reports.drop(*inputs.columns).columns)


def embed_reports(reports: DataFrame, encoder: TextModel) -> DataFrame:
    """Add embeddings of the standard (`l4_vec`) and the report (`ct_vec`), and their cosine similarity (`cos_sim`)."""
    encoded = encoder.apply(reports, l4_vec=F.col("level_4"), ct_vec=F.col("content"))
    return encoded.withColumn(
        "cos_sim", cosine_similarity(F.col("l4_vec"), F.col("ct_vec"))
    )


def score_reports(reports: DataFrame, classifier: TextModel) -> DataFrame:
    """Add `score`: the classifier's last output (the bad-report class), averaged over the report's windows."""
    return classifier.apply(reports, score=F.col("content")).withColumn(
        "score", F.element_at("score", -1)
    )


def _write_model_files(files: DataFrame) -> list[str]:
    """Write the `MODEL_FILES` to the shared directory and return their paths."""
    contents = dict(collect_small(files, "the text models"))
    scratch_dir = folders.scratch_path(files.sparkSession)
    for name in MODEL_FILES:
        folders.write_bytes(
            files.sparkSession, f"{scratch_dir}/{name}", bytes(contents[name])
        )
    return [f"{scratch_dir}/{name}" for name in MODEL_FILES]
