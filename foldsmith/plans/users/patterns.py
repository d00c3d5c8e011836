"""Sequential pattern mining on user tags, and purchase propensity models built on the frequent patterns."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled, probability
from foldsmith.functions.lists import join_items
from foldsmith.models.term_classifier import TermClassifier, TermSettings, vectorize
from foldsmith.operators.folds import FOLDS, with_folds
from foldsmith.operators.patterns import Patterns, PatternSettings
from foldsmith.plans.decisions import write_median_threshold_predictions
from foldsmith.plans.users.columns import parse_tags
from foldsmith.plans.users.propensity import SEQUENCE_FOLD_SEED
from foldsmith.session import run_concurrently
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import read_repartitioned, ensure_parallelism

__all__ = ["tag_order_patterns", "propensity_from_tag_patterns"]

TAG_PATTERNS = PatternSettings(max_length=3, min_holders=5, one_in=100)
PATTERN_TERMS = TermSettings(penalty=1.0, buckets=1 << 18)


def tag_order_patterns(
    spark: SparkSession, data_dir: str, settings: PatternSettings = TAG_PATTERNS
) -> DataFrame:
    """Mine sequential patterns of up to three tags with a minimum support of 1% of labelled users (at least five).

    Returns the user count, buyer count and purchase rate for each pattern.
    """
    sequences_df = materialize(_read_tag_lists(spark, data_dir).filter(is_labelled()))
    patterns = Patterns.mine(
        sequences_df, settings.threshold(sequences_df.count()), settings.max_length
    )
    support_df = patterns.count_holders(
        sequences_df,
        {"n_users": F.count("*"), "n_buyers": F.count_if(F.col("label") == 1)},
    )
    return support_df.select(
        join_items(F.col("items")).alias("pattern"),
        F.size("items").alias("n_tags"),
        "n_users",
        "n_buyers",
        (F.col("n_buyers") / F.col("n_users")).alias("buy_rate"),
    )


def propensity_from_tag_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PatternSettings = TAG_PATTERNS,
) -> DataFrame:
    """Predict purchases with logistic regression on tag patterns mined per fold, thresholding at the median score.

    Saves each fold's patterns and classifier under `model`, then reloads them for scoring. Writes the
    `predictions_<F1 digits>` CSV directory and the `decision` report.
    """
    output = JobFolder.create(spark, output_dir, "propensity_from_tag_patterns")
    sequences_df = ensure_parallelism(
        materialize(
            with_folds(_read_tag_lists(spark, data_dir), "pid", SEQUENCE_FOLD_SEED)
        ),
        "pid",
    )
    fit_pattern_models(sequences_df, settings, output.path("model"))
    return write_median_threshold_predictions(
        materialize(score_by_patterns(sequences_df, output.path("model"))), output
    )[0]


def mine_out_of_fold_patterns(
    sequences_df: DataFrame, settings: PatternSettings
) -> list[DataFrame]:
    """For each `fold`, return the `(items, n_users)` of frequent patterns, using only the other folds' sequences.

    Mines once for all folds at their lowest support threshold, then counts support per fold.
    """
    labelled_df = sequences_df.filter(is_labelled())
    train_counts = F.array(
        *[F.count_if(F.col("fold") != fold) for fold in range(FOLDS)]
    )
    min_supports = [
        settings.threshold(size) for size in labelled_df.agg(train_counts).first()[0]
    ]
    candidates = Patterns.mine(labelled_df, min(min_supports), settings.max_length)
    support_df = materialize(
        candidates.count_holders(labelled_df, {"outside": train_counts})
    )
    return [
        support_df.select("items", F.col("outside")[fold].alias("n_users")).filter(
            F.col("n_users") >= min_support
        )
        for fold, min_support in enumerate(min_supports)
    ]


def fit_pattern_models(
    sequences_df: DataFrame, settings: PatternSettings, model_dir: str
) -> None:
    """Fit and save each fold's patterns and classifier, training on the other four folds.

    Expects materialized `(label, fold, items)` rows.
    """

    def fit_fold(fold: int, patterns_df: DataFrame) -> None:
        fold_dir = JobFolder(sequences_df.sparkSession, f"{model_dir}/fold_{fold}")
        train_df = sequences_df.filter(F.col("fold") != fold).withColumn(
            "weight", F.lit(1.0)
        )
        features_df = materialize(
            _vectorize_patterns(
                train_df,
                fold_dir.write_table("patterns", patterns_df),
                PATTERN_TERMS.buckets,
            )
        )
        TermClassifier.fit(features_df, PATTERN_TERMS).save(fold_dir.path("classifier"))

    fold_patterns = enumerate(mine_out_of_fold_patterns(sequences_df, settings))
    run_concurrently(
        sequences_df.sparkSession,
        [partial(fit_fold, fold, patterns_df) for fold, patterns_df in fold_patterns],
    )


def score_by_patterns(sequences_df: DataFrame, model_dir: str) -> DataFrame:
    """Replace `items` with `n_patterns` and `score`, using the model for each row's `fold`.

    Rows with a null `fold` get the mean across all five models.
    """
    key_cols = sequences_df.drop("items").columns

    def score_fold(fold: int) -> DataFrame:
        fold_dir = JobFolder(sequences_df.sparkSession, f"{model_dir}/fold_{fold}")
        classifier = TermClassifier.load(fold_dir.path("classifier"))
        fold_filter = F.coalesce("fold", F.lit(fold)) == fold
        features_df = _vectorize_patterns(
            sequences_df.filter(fold_filter),
            fold_dir.read_table("patterns"),
            classifier.buckets,
        )
        return classifier.score(features_df, [*key_cols, "n_terms"]).withColumn(
            "model", F.lit(fold)
        )

    scored_df = reduce(
        DataFrame.union,
        run_concurrently(
            sequences_df.sparkSession,
            [partial(score_fold, fold) for fold in range(FOLDS)],
        ),
    )
    # Sum in fold order so that identical probabilities produce identical floating-point means.
    fold_probs = [
        F.max(F.when(F.col("model") == fold, probability(F.col("fold_scores")[0])))
        for fold in range(FOLDS)
    ]
    prob_sum = sum(F.coalesce(prob, F.lit(0.0)) for prob in fold_probs)
    return scored_df.groupBy(*key_cols).agg(
        F.avg("n_terms").alias("n_patterns"), (prob_sum / F.count("*")).alias("score")
    )


def _vectorize_patterns(
    sequences_df: DataFrame, patterns_df: DataFrame, num_buckets: int
) -> DataFrame:
    matched_patterns = Patterns.of_table(patterns_df).held(
        sequences_df.sparkSession, F.col("items")
    )
    return vectorize(
        sequences_df.withColumn("terms", matched_patterns).drop("items"), num_buckets
    )


def _read_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "user_profiles").select(
        "pid", "label", parse_tags().alias("items")
    )
