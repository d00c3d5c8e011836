"""Keyword extraction for good and bad reports, by word frequency and by TextRank, and the derived features.

Jobs that depend on TextRank accept `keywords_dir`, a saved result of `textrank_keywords`. Passing it skips the
PageRank computation and keeps the keywords consistent between earlier and later reports.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.text import (
    count_flags,
    keyword_flags,
    keyword_positions,
    count_vocabulary_matches,
    text_or_empty,
)
from foldsmith.functions.vectors import norm
from foldsmith.models.stages import PersistableStage
from foldsmith.operators import keywords, textrank
from foldsmith.operators.decomposition import Projection, compute_moments
from foldsmith.operators.segmentation import Lexicon
from foldsmith.plans.reports.inputs import read_lexicon, read_reports
from foldsmith.plans.reports.words import reports_with_non_copied_words
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import read_table

__all__ = [
    "word_counts_by_label",
    "label_keywords",
    "frozen_keyword_features",
    "refreeze_keyword_features",
    "keyword_information_value",
    "word_cooccurrence_edges",
    "textrank_keywords",
    "exclusive_keywords",
    "report_keyword_flags",
    "keyword_flag_components",
    "informative_keyword_components",
]

LABELS = (0, 1)

# Target explained variance ratio for the PCA of each label's flags, before and after feature selection.
FLAG_VARIANCE = {0: 0.8, 1: 0.8}
SELECTED_FLAG_VARIANCE = {0: 0.8, 1: 0.95}


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-copied verb, adverb and adjective in the reports, per label."""
    return keywords.count_words(
        reports_with_non_copied_words(spark, data_dir), F.col("words")
    )


def label_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word lists 'bad' (the top 30 in bad reports) and 'good' (the remaining words in the overall top 130)."""
    return keywords.select_frequent_words(word_counts_by_label(spark, data_dir))


def frozen_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bad-report word's first position and the good-report word count, using the saved word lists."""
    return _word_list_features(
        spark, data_dir, read_table(spark, data_dir, "keyword_lists")
    )


def refreeze_keyword_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute `frozen_keyword_features` with word lists rebuilt from the current labels.

    Writes the `keyword_lists` table, which can replace the input table of the same name.
    """
    output = JobFolder.create(spark, output_dir, "refreeze_keyword_features")
    return _word_list_features(
        spark,
        data_dir,
        output.write_table("keyword_lists", label_keywords(spark, data_dir)),
    )


def keyword_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved keyword's information value and whether it is high enough to separate good from bad reports."""
    return _with_content_information_value(
        read_reports(spark, data_dir), read_table(spark, data_dir, "keyword_lists")
    )


def word_cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of candidate words that co-occur at most five words apart in a sentence, per label."""
    pairs = textrank.find_cooccurrences(
        read_reports(spark, data_dir), F.col("content"), read_lexicon(spark, data_dir)
    )
    return pairs.filter(F.col("word_a") != F.col("word_b"))


def textrank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's top 100 words by TextRank weight."""
    return textrank.top_keywords(
        read_reports(spark, data_dir), F.col("content"), read_lexicon(spark, data_dir)
    )


def exclusive_keywords(
    spark: SparkSession, data_dir: str, keywords_dir: str | None = None
) -> DataFrame:
    """Return each label's TextRank keywords, excluding those shared with the other label."""
    top_words = (
        spark.read.parquet(keywords_dir)
        if keywords_dir
        else textrank_keywords(spark, data_dir)
    )
    return keywords.select_exclusive_words(top_words).select(
        "label", "word", "slot", "weight"
    )


def report_keyword_flags(
    spark: SparkSession, data_dir: str, keywords_dir: str | None = None
) -> DataFrame:
    """Return per-report presence flags and match counts for each label's exclusive keywords."""
    words = keywords_by_label(
        materialize(exclusive_keywords(spark, data_dir, keywords_dir))
    )
    flagged = with_keyword_flags(read_reports(spark, data_dir), words)
    return flagged.select("id", "flags_0", "flags_1", "content_0_cnt", "content_1_cnt")


def keyword_flag_components(
    spark: SparkSession, data_dir: str, keywords_dir: str | None = None
) -> DataFrame:
    """Reduce each label's keyword flags to the principal components that explain 80% of their variance."""
    words = keywords_by_label(
        materialize(exclusive_keywords(spark, data_dir, keywords_dir))
    )
    reports = read_reports(spark, data_dir)
    return _with_norms(fit_keyword_flags(reports, [words])[0].transform(reports))


def informative_keyword_components(
    spark: SparkSession, data_dir: str, keywords_dir: str | None = None
) -> DataFrame:
    """Like `keyword_flag_components`, but restricted to the keywords selected by information value."""
    reports = read_reports(spark, data_dir)
    scored_keywords = _with_content_information_value(
        reports, materialize(exclusive_keywords(spark, data_dir, keywords_dir))
    )
    words = keywords_by_label(materialize(scored_keywords.filter("selected")))
    components = _with_norms(
        fit_keyword_flags(reports, [words], SELECTED_FLAG_VARIANCE)[0].transform(
            reports
        )
    )
    count_cols = [
        F.lit(len(words[label])).alias(f"n_selected_{label}") for label in LABELS
    ]
    return components.select("id", *count_cols, *components.columns[1:])


def keywords_by_label(keyword_table: DataFrame) -> dict[int, list[str]]:
    """Collect each label's words, in slot order, from a materialized table of exclusive keywords."""
    word_lists = keywords.collect_word_lists(keyword_table, "label")
    return {label: word_lists.get(label, []) for label in LABELS}


def with_word_list_features(reports: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """Add `bad_word_positions` and `good_word_count`. Requires each report's non-copied words in `words`."""
    word_lists = keywords.collect_word_lists(keyword_lists)
    return reports.withColumns(
        {
            "bad_word_positions": keyword_positions(
                text_or_empty("content"), word_lists.get(keywords.BAD_LIST, [])
            ),
            "good_word_count": count_vocabulary_matches(
                F.col("words"), word_lists.get(keywords.GOOD_LIST, [])
            ),
        }
    )


def with_keyword_flags(
    reports: DataFrame, words: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Add the keyword presence flags `flags_<label>` and the match count `content_<label>_cnt`."""
    content = text_or_empty("content")
    flagged = reports.withColumns(
        {f"flags_{label}": keyword_flags(content, words[label]) for label in words}
    )
    return flagged.withColumns(
        {
            f"content_{label}_cnt": count_flags(F.col(f"flags_{label}"))
            for label in words
        }
    )


@dataclass(eq=False)
class KeywordFlagsModel(PersistableStage):
    """Adds each label's keyword flags, match count and principal components (`content_pr<label>`) from `content`."""

    words: Mapping[int, Sequence[str]]
    components: Mapping[int, Projection]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        projected = {
            f"content_pr{label}": pca.of(F.col(f"flags_{label}"))
            for label, pca in self.components.items()
        }
        return with_keyword_flags(dataset, self.words).withColumns(projected)

    def save_state(self, folder: JobFolder) -> None:
        for label in LABELS:
            folder.write_json(f"words_{label}", self.words[label])
            folder.write_arrays(f"components_{label}", **asdict(self.components[label]))

    @classmethod
    def load_state(cls, folder: JobFolder) -> Self:
        words = {label: folder.read_report(f"words_{label}") for label in LABELS}
        return cls(
            words,
            {
                label: Projection(**folder.read_arrays(f"components_{label}"))
                for label in LABELS
            },
        )


class KeywordFlags(Estimator):
    """Extracts each label's exclusive TextRank keywords and fits a PCA on their flags."""

    def __init__(self, lexicon: Lexicon) -> None:
        super().__init__()
        self.lexicon = lexicon

    def _fit(self, dataset: DataFrame) -> KeywordFlagsModel:
        top_words = textrank.top_keywords(dataset, F.col("content"), self.lexicon)
        return fit_keyword_flags(
            dataset,
            [
                keywords_by_label(
                    materialize(keywords.select_exclusive_words(top_words))
                )
            ],
        )[0]


def fit_keyword_flags(
    reports: DataFrame,
    word_lists: Sequence[Mapping[int, Sequence[str]]],
    variance: Mapping[int, float] = FLAG_VARIANCE,
) -> list[KeywordFlagsModel]:
    """Fit one model per label-to-keywords mapping, in a single pass over the reports."""
    words_by_col = {
        f"flags_{index}_{label}": words[label]
        for index, words in enumerate(word_lists)
        for label in LABELS
    }
    flagged = reports.select(
        *[
            keyword_flags(text_or_empty("content"), words).alias(name)
            for name, words in words_by_col.items()
        ]
    )
    moments = iter(
        compute_moments(
            flagged, {name: len(words) for name, words in words_by_col.items()}
        ).values()
    )
    return [
        KeywordFlagsModel(
            words,
            {
                label: next(moments).principal_components(variance[label])
                for label in LABELS
            },
        )
        for words in word_lists
    ]


def _word_list_features(
    spark: SparkSession, data_dir: str, keyword_lists: DataFrame
) -> DataFrame:
    features = with_word_list_features(
        reports_with_non_copied_words(spark, data_dir), keyword_lists
    )
    return features.select("id", "bad_word_positions", "good_word_count")


def _with_content_information_value(
    reports: DataFrame, keyword_table: DataFrame
) -> DataFrame:
    return keywords.with_information_value(
        reports, text_or_empty("content"), keyword_table
    )


def _with_norms(reports: DataFrame) -> DataFrame:
    component_cols = [f"content_pr{label}" for label in LABELS]
    norms = [
        norm(F.col(name)).alias(f"norm_{label}")
        for label, name in zip(LABELS, component_cols)
    ]
    return reports.select("id", *component_cols, *norms)
