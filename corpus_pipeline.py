"""Pipeline from raw documents to packed training sequences: language and quality filters, deduplication, packing.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return documents
with the schema unchanged; an empty table passes through. The two filters evaluate every row, including duplicates.
From the first deduplication on, `doc_id` is non-null and unique. Every stage processes texts without truncation and
passes any extra columns through unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.text import has_letter
from foldsmith.llm import jobs
from foldsmith.llm.corpus import filter_kept_documents, read_input, materialize_table
from foldsmith.llm.exact_dedup import exact_duplicates
from foldsmith.llm.language import LanguageModel
from foldsmith.llm.near_dedup import near_duplicates

# Low enough to accept a text that is an even mix of two known languages.
MIN_LANGUAGE_SCORE = 0.4
# Trigram coverage is close to 1 for known languages and close to 0 for other scripts or encoded data.
MIN_TRIGRAM_COVERAGE = 0.5


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on the `lang` column and keep the documents it recognises.

    Drops texts that are null, contain no letters, or have a low language score or trigram coverage. If no document has
    a language label, keeps all texts that contain a letter.
    """
    model = LanguageModel.fit(docs)
    text = F.col("text")
    if not model.languages:
        return docs.filter(has_letter(text))
    pred = model.predict(spark, text)
    return docs.filter(
        (pred["score"] >= MIN_LANGUAGE_SCORE)
        & (pred["familiarity"] >= MIN_TRIGRAM_COVERAGE)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on the `labels` table. Keeps all documents if none is labelled."""
    model = jobs.fit_quality_model(docs, read_input(spark, sf_dir, "labels"))
    return docs.filter(model.score(docs) >= jobs.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the first. Null is treated as empty."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% 5-word shingle overlap) and all texts without words."""
    return filter_kept_documents(docs, near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences. A null or empty text yields only the EOS token."""
    return jobs.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_language),
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
