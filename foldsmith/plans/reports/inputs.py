"""Input readers for the report jobs."""

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.pooling import ItemVectors
from foldsmith.operators.segmentation import Lexicon
from foldsmith.sources.tables import WORD_VECTOR_WIDTH, read_repartitioned, read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports, repartitioned for parallel text processing."""
    return read_repartitioned(spark, data_dir, "hazard_reports")


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the lexicon used for word segmentation."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def read_word_vectors(spark: SparkSession, data_dir: str) -> ItemVectors:
    """Read the pretrained text encoder's word vectors."""
    return ItemVectors.of(
        read_table(spark, data_dir, "word_vectors"), "word", WORD_VECTOR_WIDTH
    )
