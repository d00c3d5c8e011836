"""Streaming jobs that score incoming reports and maintain per-category statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.copying import with_pair_features, with_pair_tokens
from foldsmith.plans.reports.inputs import read_lexicon
from foldsmith.plans.reports.saved_trees import read_saved_trees, with_tree_scores
from foldsmith.sources import uploads
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.stored_table import StoredTable
from foldsmith.sources.tables import ensure_parallelism, stream_table
from foldsmith.streaming.runner import upsert_aggregates, run_micro_batches

__all__ = ["stream_report_scoring", "stream_level_bad_rates"]

_SCORES_SCHEMA = "upload_id bigint, id bigint, score double, predicted int"
_BAD_RATES_SCHEMA = "level_no int, category string, n_reports bigint, n_labelled bigint, n_bad bigint, bad_rate double"


def stream_report_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score every valid uploaded report with the saved models.

    Appends to the `scores` table. Invalid records go to the `quarantine` table and do not stop the stream.
    """
    output = JobFolder.open(spark, output_dir, "stream_report_scoring")
    scores = StoredTable(spark, output.path("scores"), _SCORES_SCHEMA)
    quarantine = uploads.quarantine_table(output)
    lexicon = read_lexicon(spark, data_dir)
    models = read_saved_trees(spark, data_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = uploads.check_reports(
            ensure_parallelism(batch_df, "upload_id")
        ).persist()
        try:
            quarantine.commit(batch_id, uploads.rejected(records))
            features = with_pair_features(
                with_pair_tokens(uploads.accepted(records), lexicon)
            )
            scores.commit(batch_id, with_tree_scores(features, models))
        finally:
            records.unpersist()

    run_micro_batches(
        stream_table(spark, data_dir, "report_uploads", files_per_batch),
        output,
        score_batch,
    )
    return scores.read()


def stream_level_bad_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the bad report rate for each category of the first three levels in the `bad_rates` table."""
    reports = stream_table(spark, data_dir, "hazard_reports", files_per_batch)
    levels = reports.select(
        "label",
        F.posexplode(F.array("level_1", "level_2", "level_3")).alias("pos", "category"),
    )
    rates = (
        levels.dropna(subset="category")
        .groupBy((F.col("pos") + 1).alias("level_no"), "category")
        .agg(
            F.count("*").alias("n_reports"),
            F.count("label").alias("n_labelled"),
            F.count_if(F.col("label") == 1).alias("n_bad"),
            F.avg("label").alias("bad_rate"),
        )
    )
    output = JobFolder.open(spark, output_dir, "stream_level_bad_rates")
    table = StoredTable(
        spark, output.path("bad_rates"), _BAD_RATES_SCHEMA, ["level_no", "category"]
    )
    upsert_aggregates(rates, output, table)
    return table.read()
