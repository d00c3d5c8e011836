"""TextRank (Mihalcea and Tarau, 2004): PageRank over a word co-occurrence graph, with one graph per label."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled
from foldsmith.functions.lists import drop_first_items
from foldsmith.functions.text import is_word, split_sentences
from foldsmith.operators.batches import sum_batches
from foldsmith.operators.lookup import (
    lookup_join,
    check_collect_limit,
    materialize_and_measure,
)
from foldsmith.operators.ordering import with_row_number, top_k_per_group
from foldsmith.operators.segmentation import Lexicon
from foldsmith.sources.folders import materialize

# Part-of-speech tags of keyword candidates: adjectives, adverbs, time words, verbs and set phrases.
KEYWORD_TAGS = ("a", "d", "t", "v", "l")

COOCCURRENCE_WINDOW = 5
NUM_KEYWORDS = 100
DAMPING = 0.85
TOLERANCE = 1e-10
_TIE_DECIMALS = 9


def find_cooccurrences(
    df: DataFrame,
    text: Column,
    lexicon: Lexicon,
    tags: Sequence[str] = KEYWORD_TAGS,
    reach: int = COOCCURRENCE_WINDOW,
) -> DataFrame:
    """Return the distinct `(label, word_a, word_b)` candidate pairs at most `reach` words apart in a sentence.

    Pairs satisfy `word_a <= word_b`. Every candidate is also paired with itself to preserve isolated vertices.
    Each position yields at most `reach + 1` pairs, so the cost is linear in the text length.
    """
    return _cooccurrence_pairs(df, ["label"], text, lexicon, tags, reach).distinct()


def pagerank(pairs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return `(label, word, weight)` for the graphs from `find_cooccurrences`. Weights sum to 1 per label."""
    return pagerank_by_variant(
        pairs.withColumn("variants", F.lit(1)), 1, tolerance
    ).drop("variant")


def pagerank_by_variant(
    pairs: DataFrame, count: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return `(label, word, variant, weight)` for `count` graph variants, defined by each pair's `variants` bitmask.

    The edges grow with the corpus and stay distributed. The vertex count is bounded by the lexicon, so the ranks
    fit in one vector per variant. Each pass over the edges multiplies all vectors at once, without reshuffling
    the edges. Each weight's relative error is at most `tolerance`.
    """
    pairs = materialize(pairs)
    is_self_pair = F.col("word_a") == F.col("word_b")
    words = pairs.filter(is_self_pair).select(
        "label", F.col("word_a").alias("word"), "variants"
    )
    vertices = materialize_and_measure(
        with_row_number(words, [], ["label", "word"], "vertex")
    )
    check_collect_limit(8 * count * vertices.table.count(), "the words' ranks")
    local_vertices = vertices.table.drop("word").toArrow().sort_by("vertex")
    is_member = _unpack_bitmasks(local_vertices["variants"].to_numpy(), count)

    edges = pairs.filter(~is_self_pair)
    for endpoint in "ab":
        vertex_lookup = replace(
            vertices,
            table=vertices.table.drop("variants").toDF(
                "label", f"word_{endpoint}", endpoint
            ),
        )
        edges = lookup_join(edges, vertex_lookup, ["label", f"word_{endpoint}"])
    ranks = _solve_pagerank(
        materialize(edges.select("a", "b", "variants")), is_member, tolerance
    )[is_member]

    variant, vertex = np.nonzero(is_member)
    graph_id = (
        np.unique(local_vertices["label"].to_numpy(), return_inverse=True)[1][vertex]
        * count
        + variant
    )
    weights = pa.table(
        {
            "vertex": vertex,
            "variant": variant,
            "weight": ranks / np.bincount(graph_id, ranks)[graph_id],
        }
    )
    return vertices.table.join(
        pairs.sparkSession.createDataFrame(weights), "vertex"
    ).drop("vertex", "variants")


def top_keywords(
    df: DataFrame, text: Column, lexicon: Lexicon, k: int = NUM_KEYWORDS
) -> DataFrame:
    """Return `(label, word, word_rank, weight)` for each label's top `k` words, breaking ties by code point."""
    return _top_words_by_weight(
        pagerank(find_cooccurrences(df, text, lexicon)), ["label"], k
    )


def out_of_fold_top_keywords(
    df: DataFrame, text: Column, lexicon: Lexicon, folds: int, k: int = NUM_KEYWORDS
) -> DataFrame:
    """Compute `top_keywords` for each `fold` from the rows outside it. Texts are read and tokenized only once."""
    out_of_fold_mask = sum(
        F.when(F.col("fold") == fold, 0).otherwise(1 << fold) for fold in range(folds)
    )
    raw_pairs = _cooccurrence_pairs(
        df.withColumn("variants", out_of_fold_mask),
        ["label", "variants"],
        text,
        lexicon,
        KEYWORD_TAGS,
        COOCCURRENCE_WINDOW,
    )
    pairs = raw_pairs.groupBy("label", "word_a", "word_b").agg(
        F.bit_or("variants").alias("variants")
    )
    return _top_words_by_weight(
        pagerank_by_variant(pairs, folds).withColumnRenamed("variant", "fold"),
        ["fold", "label"],
        k,
    )


def _cooccurrence_pairs(
    df: DataFrame,
    keep_cols: Sequence[str],
    text: Column,
    lexicon: Lexicon,
    tags: Sequence[str],
    reach: int,
) -> DataFrame:
    sentences = df.filter(is_labelled()).select(
        *keep_cols, F.explode(split_sentences(text)).alias("sentence")
    )
    tokenized = lexicon.tokenize(
        sentences.filter(F.col("sentence") != ""),
        F.col("sentence"),
        "tokens",
        tagged=True,
    )
    # Words with other POS tags become nulls to preserve positions; punctuation is dropped.
    candidates = F.transform(
        F.filter("tokens", lambda token: is_word(token.word)),
        lambda token: F.when(token.pos_tag.isin(*tags), F.lower(token.word)),
    )
    lead_cols = [f"ahead_{offset}" for offset in range(reach + 1)]
    zipped = F.arrays_zip(
        *[
            drop_first_items(F.col("words"), offset).alias(name)
            for offset, name in enumerate(lead_cols)
        ]
    )
    windows = tokenized.select(*keep_cols, candidates.alias("words")).select(
        *keep_cols, F.inline(zipped)
    )
    pairs = windows.filter(F.isnotnull("ahead_0")).select(
        *keep_cols, "ahead_0", F.explode(F.array(*lead_cols)).alias("near")
    )
    return pairs.filter(F.isnotnull("near")).select(
        *keep_cols,
        F.least("ahead_0", "near").alias("word_a"),
        F.greatest("ahead_0", "near").alias("word_b"),
    )


def _top_words_by_weight(weights: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    ranked = top_k_per_group(
        weights, k, F.round("weight", _TIE_DECIMALS), "word", "word_rank", by=by
    )
    return ranked.select(*by, "word", "word_rank", "weight")


def _solve_pagerank(
    edges: DataFrame, is_member: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve `rank = 1 + DAMPING * (sum of the neighbours' rank / degree)` for the vertices of each variant.

    This equals PageRank up to scale, since the weight of dangling vertices is redistributed uniformly. For an
    undirected graph, dividing by the square root of the degree makes the system symmetric, so conjugate gradients
    apply. They need about 30 passes where power iteration may need 150. Converged variants are not updated again.
    """
    sqrt_degree = np.sqrt(
        np.maximum(_neighbour_sums(edges, np.ones(is_member.shape)), 1)
    )
    solutions = np.zeros(sqrt_degree.shape)
    residuals = is_member / sqrt_degree
    directions = residuals.copy()
    while len(
        unconverged := np.flatnonzero(
            np.abs(residuals * sqrt_degree).max(axis=1, initial=0.0) > tolerance
        )
    ):
        matvecs = (
            directions
            - DAMPING * _neighbour_sums(edges, directions / sqrt_degree) / sqrt_degree
        )
        for variant in unconverged:
            residual = residuals[variant]
            direction = directions[variant]
            matvec = matvecs[variant]
            residual_norm_sq = residual @ residual
            step_size = residual_norm_sq / (direction @ matvec)
            solutions[variant] += step_size * direction
            residual -= step_size * matvec
            directions[variant] = (
                residual + (residual @ residual) / residual_norm_sq * direction
            )
    return solutions * sqrt_degree


def _neighbour_sums(edges: DataFrame, values: np.ndarray) -> np.ndarray:
    """Sum the neighbours' values per variant and vertex. `values` is broadcast once, for this pass only."""
    broadcast_values = edges.sparkSession.sparkContext.broadcast(values)

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        sums = []
        for vector, is_edge in zip(
            broadcast_values.value,
            _unpack_bitmasks(batch["variants"].to_numpy(), len(broadcast_values.value)),
        ):
            a = batch["a"].to_numpy()[is_edge]
            b = batch["b"].to_numpy()[is_edge]
            sums.append(
                np.bincount(a, vector[b], len(vector))
                + np.bincount(b, vector[a], len(vector))
            )
        return np.array(sums)

    try:
        return sum_batches(edges, compute_partial_sums, values.shape)
    finally:
        broadcast_values.destroy()


def _unpack_bitmasks(masks: np.ndarray, count: int) -> np.ndarray:
    return (masks >> np.arange(count)[:, None] & 1).astype(bool)
