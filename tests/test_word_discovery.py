"""Tests for word discovery on synthetic texts and on words held out from the sample lexicon."""

import math
import shutil
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.operators.segmentation import Lexicon
from foldsmith.operators.word_discovery import DiscoverySettings, score_candidates
from foldsmith.plans.reports.new_words import discover_new_words
from foldsmith.specifications import load_specification
from tests.support import read_report, collect_sorted_rows, run_sql


def test_cohesion_and_entropies_match_hand_computed_values(spark, either_size):
    texts_df = spark.createDataFrame(
        [("甲乙丙，丁甲乙丙 甲乙x戊甲乙",), ("甲己己己己",), (None,)], "text string"
    )
    actual = collect_sorted_rows(
        score_candidates(
            texts_df, DiscoverySettings(min_occurrences=3, min_cohesion=1.0)
        )
    )
    # The texts contain 17 Chinese characters. Occurrences of the first word overlap. The second word is preceded
    # by two run boundaries and two distinct characters, and followed by two run boundaries and the same character twice.
    expected_entropy = math.log(3) - 2 / 3 * math.log(2)
    assert actual == [
        (
            "己己",
            3,
            *map(
                pytest.approx,
                (math.log(17 * 3 / (4 * 4)), expected_entropy, expected_entropy),
            ),
            False,
        ),
        (
            "甲乙",
            4,
            *map(
                pytest.approx,
                (math.log(17 * 4 / (5 * 4)), math.log(4), 1.5 * math.log(2)),
            ),
            True,
        ),
    ]


def test_rediscovers_frequent_words_held_out_from_lexicon(spark, small_dir, tmp_path):
    token_lists = run_sql(load_specification("report_tokens"), small_dir)[
        "tokens"
    ].to_pylist()
    counts = Counter(
        word
        for tokens in token_lists
        for word in tokens
        if 2 <= len(word) <= 4 and "一" <= min(word)
    )
    withheld = {word for word, _ in counts.most_common(200)[100:]}
    lexicon_pdf = pd.read_parquet(f"{small_dir}/lexicon.parquet").query(
        "word not in @withheld"
    )
    lexicon_pdf.to_parquet(tmp_path / "lexicon.parquet", index=False)
    shutil.copy(f"{small_dir}/hazard_reports.parquet", tmp_path)

    discovered_pdf = discover_new_words(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    new_words = sorted(discovered_pdf.word[discovered_pdf.is_new])
    qualifying_words = run_sql(load_specification("discover_new_words"), small_dir)[
        "word"
    ].to_pylist()
    # About 75% of the held-out words meet the thresholds.
    assert (
        withheld.intersection(new_words) == withheld.intersection(qualifying_words)
        and len(withheld.intersection(new_words)) > 70
    )
    metrics = read_report(tmp_path / "out", "discovery")
    assert (metrics["new"], metrics["share_of_found_words_known"]) == (
        len(new_words),
        pytest.approx(1 - discovered_pdf.is_new.mean()),
    )

    extended_lexicon_df = spark.read.parquet(str(tmp_path / "out" / "lexicon"))
    new_words_df = extended_lexicon_df.where(F.col("word").isin(new_words))
    assert extended_lexicon_df.count() == len(lexicon_pdf) + len(new_words)
    assert collect_sorted_rows(
        Lexicon(extended_lexicon_df).tokenize(new_words_df, F.col("word"), "tokens")
    ) == [(word, None, [word]) for word in new_words]
