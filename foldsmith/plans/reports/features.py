"""Corpus-level report features and the combined report feature table."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled
from foldsmith.functions.text import text_or_empty
from foldsmith.models.stages import PersistableStage
from foldsmith.operators import copying
from foldsmith.operators.decomposition import Projection, sparse_truncated_svd
from foldsmith.operators.encoders import Encoding, target_encoding
from foldsmith.operators.lookup import measure_table
from foldsmith.operators.profiling import columns_by_name
from foldsmith.operators.segmentation import Lexicon
from foldsmith.operators.tfidf import TfIdf, terms_of
from foldsmith.plans.reports.inputs import read_lexicon, read_reports
from foldsmith.plans.reports.keywords import KeywordFlags, with_word_list_features
from foldsmith.plans.reports.words import tokenized_reports, with_segmented_text
from foldsmith.session import run_concurrently
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import read_table

__all__ = [
    "report_tfidf",
    "report_tfidf_svd",
    "report_level_features",
    "report_feature_table",
]

TFIDF_COMPONENTS = 16

LEVELS = ("level_1", "level_2", "level_3", "level_4")
# Level 4 has no risk score: many standards have so few reports that it would cause target leakage.
RATED_LEVELS = LEVELS[:3]
LEVEL_FEATURES = (
    *[f"{level}_risk_score" for level in RATED_LEVELS],
    *[f"{level}_strlen" for level in LEVELS],
    *[f"{level}_code" for level in LEVELS],
)
REPORT_FEATURES = (
    *copying.PAIR_FEATURES,
    "bad_word_positions",
    "good_word_count",
    "content_0_cnt",
    "content_1_cnt",
    "content_pr0",
    "content_pr1",
    "content_word_cnt",
    "content_tfidf",
    *LEVEL_FEATURES,
)


def report_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each of the 10,000 most frequent terms in each report that contains it."""
    documents = _load_documents(spark, data_dir)
    return documents.select(
        "id", F.inline(TfIdf.fit(documents, "terms").weights(F.col("terms")))
    ).drop("index")


def report_tfidf_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each report's TF-IDF vector to 16 dense features with truncated SVD."""
    documents = _load_documents(spark, data_dir)
    return TfIdfComponents().fit(documents).transform(documents).drop("terms")


def report_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the four inspection levels by bad-report rate, string length and ordinal code."""
    reports = read_table(spark, data_dir, "hazard_reports")
    return LevelEncoder().fit(reports).transform(reports).select("id", *LEVEL_FEATURES)


def report_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all numeric report features: copy detection, keywords, text components and level encodings.

    Writes the `train_features` and `test_features` tables, which share a schema.
    """
    output = JobFolder.create(spark, output_dir, "report_feature_table")
    keyword_lists = read_table(spark, data_dir, "keyword_lists")
    features = materialize(
        fit_report_features(
            read_reports(spark, data_dir), read_lexicon(spark, data_dir), keyword_lists
        )[1]
    )
    output.write_table("train_features", features.filter(is_labelled()))
    output.write_table("test_features", features.filter(~is_labelled()))
    return features


def fit_report_features(
    reports: DataFrame, lexicon: Lexicon, keyword_lists: DataFrame
) -> tuple[PipelineModel, DataFrame]:
    """Fit the four stages on both splits combined; return the model and a table of `id`, `label` and `REPORT_FEATURES`.

    Equivalent to a plain `Pipeline`, but row-level features are computed once and materialized while keyword
    extraction runs concurrently. Fitted stages are applied as projections, so the reports themselves are not shuffled.
    """
    analyser = ReportAnalyser(lexicon, keyword_lists)

    def fit_base_stages() -> tuple[list[PersistableStage], DataFrame]:
        level_model = LevelEncoder().fit(reports)
        analysed = materialize(
            analyser.transform(level_model.transform(reports)).drop(*LEVELS)
        )
        return [level_model, analyser, TfIdfComponents().fit(analysed)], analysed

    fit_tasks = [lambda: KeywordFlags(lexicon).fit(reports), fit_base_stages]
    flags_model, (stages, analysed) = run_concurrently(reports.sparkSession, fit_tasks)
    features = flags_model.transform(stages[-1].transform(analysed))
    return PipelineModel([*stages, flags_model]), features.select(
        "id", "label", *REPORT_FEATURES
    )


@dataclass(eq=False)
class LevelEncoderModel(PersistableStage):
    """Adds the `LEVEL_FEATURES`. Values unseen during fitting get a null risk score and the code -1."""

    encoding: Encoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = self.encoding.renamed(rate="risk_score").apply(dataset)
        lengths = {
            f"{level}_strlen": F.length(text_or_empty(level)) for level in LEVELS
        }
        return encoded.withColumns(lengths).fillna(
            -1, [f"{level}_code" for level in LEVELS]
        )

    def save_state(self, folder: JobFolder) -> None:
        folder.write_table("levels", self.encoding.entries.table)

    @classmethod
    def load_state(cls, folder: JobFolder) -> Self:
        return cls(
            Encoding(
                columns_by_name(LEVELS), measure_table(folder.read_table("levels"))
            )
        )


class LevelEncoder(Estimator):
    """Fits a target encoding (bad-report rate) and an ordinal encoding (sort order) for each of the four levels."""

    def _fit(self, dataset: DataFrame) -> LevelEncoderModel:
        return LevelEncoderModel(target_encoding(dataset, LEVELS))


@dataclass(eq=False)
class ReportAnalyser(PersistableStage):
    """Adds row-level text features: the copy-detection and word-list features, the word count and `terms`."""

    lexicon: Lexicon
    keyword_lists: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tagged = self.lexicon.tokenize(dataset, F.col("content"), "tagged", tagged=True)
        tokenized = self.lexicon.tokenize(tagged, F.col("level_4"), "standard_tokens")
        pair_features = copying.with_pair_features(
            tokenized.withColumn("tokens", F.col("tagged.word"))
        )
        features = with_word_list_features(
            copying.with_non_copied_words(pair_features, "tagged"), self.keyword_lists
        )
        feature_cols = [
            *copying.PAIR_FEATURES,
            "bad_word_positions",
            "good_word_count",
            "content_word_cnt",
        ]
        return with_segmented_text(features).select(
            *dataset.columns, *feature_cols, terms_of(F.col("tokens")).alias("terms")
        )

    def save_state(self, folder: JobFolder) -> None:
        folder.write_table("lexicon", self.lexicon.table)
        folder.write_table("keyword_lists", self.keyword_lists)

    @classmethod
    def load_state(cls, folder: JobFolder) -> Self:
        return cls(
            Lexicon(folder.read_table("lexicon")), folder.read_table("keyword_lists")
        )


@dataclass(eq=False)
class TfIdfComponentsModel(PersistableStage):
    """Adds `content_tfidf`, the SVD projection of the TF-IDF vector of `terms`. Ignores out-of-vocabulary terms."""

    tfidf: TfIdf
    components: Projection

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "content_tfidf",
            self.components.of_sparse(self.tfidf.weights(F.col("terms"))),
        )

    def save_state(self, folder: JobFolder) -> None:
        folder.write_json("terms", self.tfidf.terms.to_pylist())
        folder.write_arrays(
            "weights", idf=self.tfidf.idf, directions=self.components.directions
        )

    @classmethod
    def load_state(cls, folder: JobFolder) -> Self:
        terms = pa.array(folder.read_report("terms"), pa.string())
        weights = folder.read_arrays("weights")
        return cls(TfIdf(terms, weights["idf"]), Projection(weights["directions"]))


class TfIdfComponents(Estimator):
    """Fits the vocabulary, IDF weights and top 16 SVD components on the `terms` column."""

    def _fit(self, dataset: DataFrame) -> TfIdfComponentsModel:
        def to_sparse_entry(entry: Column) -> Column:
            return F.struct(
                entry["index"].alias("index"), entry["weight"].alias("weight")
            )

        tfidf = TfIdf.fit(dataset, "terms")
        vectors = materialize(
            dataset.select(
                F.transform(tfidf.weights(F.col("terms")), to_sparse_entry).alias(
                    "weights"
                )
            )
        )
        components = sparse_truncated_svd(
            vectors, F.col("weights"), len(tfidf.terms), TFIDF_COMPONENTS
        )
        return TfIdfComponentsModel(tfidf, components)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        tokenized_reports(spark, data_dir).select(
            "id", terms_of(F.col("tokens")).alias("terms")
        )
    )
