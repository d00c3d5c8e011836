"""Lexicon updates based on new words discovered in inspectors' reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.word_discovery import DiscoverySettings, score_candidates
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import read_table

__all__ = ["discover_new_words"]


def discover_new_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DiscoverySettings = DiscoverySettings(),
) -> DataFrame:
    """Discover words in the deduplicated report and standard texts, and flag those missing from the lexicon.

    Writes the `lexicon` table with the new words appended, which can replace the input table of the same name.
    The `discovery` report includes the recall on candidates that are already in the lexicon.
    """
    output = JobFolder.create(spark, output_dir, "discover_new_words")
    reports = read_table(spark, data_dir, "hazard_reports")
    lexicon = read_table(spark, data_dir, "lexicon")
    texts = (
        reports.select(F.explode(F.array("content", "level_4")).alias("text"))
        .dropna()
        .distinct()
    )
    known_words = lexicon.select("word", F.lit(False).alias("is_new"))
    candidates = materialize(
        score_candidates(texts, settings)
        .join(known_words, "word", "left")
        .fillna({"is_new": True})
    )

    is_word = F.col("is_word")
    is_known = ~F.col("is_new")
    metrics = candidates.agg(
        F.count("*").alias("candidates"),
        F.count_if(is_word).alias("found"),
        F.count_if(is_word & ~is_known).alias("new"),
        F.avg(F.when(is_known, is_word.cast("int"))).alias(
            "share_of_known_candidates_found"
        ),
        F.avg(F.when(is_word, is_known.cast("int"))).alias(
            "share_of_found_words_known"
        ),
    )
    output.report("discovery", **metrics.first().asDict())
    words = candidates.filter(is_word).drop("is_word")
    output.write_table(
        "lexicon",
        lexicon.unionByName(
            words.filter("is_new").select("word"), allowMissingColumns=True
        ),
    )
    return words
