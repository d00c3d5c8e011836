"""Near-duplicate clustering: banded min-max signatures find candidates, and full shingle sets verify each edge.

Documents with identical shingle sets are deduplicated first, and the rest are bucketed by band value. A cluster only
needs enough edges to connect it, so a bucket is never expanded into all of its pairs. Instead, each document selects a
few candidates outside its own component, skipping those that the parity sketches rule out. Buckets that may contain
more edges are reprocessed with a larger candidate limit, until no candidate list is truncated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import to_list_array, map_texts
from foldsmith.llm.components import connected_components
from foldsmith.llm.corpus import (
    join_document_facts,
    measure_table_size,
    materialize_table,
    deduplicate_by_doc_id,
)
from foldsmith.llm.shingles import PROFILE_TYPE, Similarity, fold_sketches
from foldsmith.operators.lookup import lookup_join
from foldsmith.operators.ordering import top_k_per_group

# Approximate maximum number of documents per block. A task compares two blocks of a bucket (one tile) at a time.
BLOCK_ROWS = 1024

_FIRST_QUOTA, _QUOTA_GROWTH = 2, 32
# With more blocks of unconnected members than this, counting their shingles is cheaper than comparing the blocks.
_HOT_BUCKET_BLOCKS = 4

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS list
    FROM documents
), numbered AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM numbered
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Similar documents share an edge. Each connected component is labelled with its smallest id, and that document is
    kept. Texts that are null or have no words match nothing. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored, and empty input returns an empty result. Verifying a pair holds the
    full shingle sets of both texts in memory, regardless of their length.
    """
    texts = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    profile = map_texts(similarity.profile, PROFILE_TYPE, F.col("text"))
    profiles = materialize_table(
        texts.select("doc_id", profile.alias("profile")).select("doc_id", "profile.*")
    )
    duplicates = _find_identical_sets(
        profiles.filter(F.col("n_shingles") > 0).select("doc_id", "set_digest"),
        texts,
        similarity,
    )
    distinct_sets = materialize_table(
        join_document_facts(
            profiles.filter(F.col("n_shingles") > 0).drop("set_digest"),
            duplicates,
            "left_anti",
        )
    )

    components = _cluster_similar_sets(distinct_sets, texts, similarity, block_rows)
    duplicate_components = lookup_join(
        duplicates,
        measure_table_size(components.toDF("original", "component")),
        ["original"],
    )
    all_components = materialize_table(
        components.union(
            duplicate_components.select("doc_id", F.coalesce("component", "original"))
        )
    )
    joined = join_document_facts(
        profiles.select("doc_id", "n_shingles"), all_components, "left"
    )
    labelled = joined.select(
        "doc_id", "n_shingles", _component_or_doc_id().alias("component_id")
    )
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _find_identical_sets(
    profiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each duplicate `doc_id` to a lower-id `original` with the same shingle set. Digests only select candidates."""
    digests = profiles.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    shared_digests = materialize_table(
        digests.filter(F.col("copies") > 1).withColumn("members", F.col("copies"))
    )
    candidates = lookup_join(
        profiles,
        measure_table_size(shared_digests),
        ["set_digest"],
        "inner",
        frequency="members",
    )
    candidate_texts = materialize_table(
        join_document_facts(
            texts, materialize_table(candidates.drop("set_digest")), "inner"
        )
    )

    is_original = F.col("doc_id") == F.col("original")
    originals = measure_table_size(
        candidate_texts.filter(is_original).select(
            "original", "copies", F.col("text").alias("partner_text")
        )
    )
    text_pairs = lookup_join(
        candidate_texts.filter(~is_original),
        originals,
        ["original"],
        "inner",
        frequency="copies",
    )
    return materialize_table(
        text_pairs.filter(_compare_texts(similarity.is_equal)).select(
            "doc_id", "original"
        )
    )


def _cluster_similar_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return `doc_id` and `component` for each distinct shingle set connected to one with a smaller id."""
    members = _bucket_members(distinct_sets)
    candidate_ids = materialize_table(members.select("doc_id").distinct())
    sketches = materialize_table(
        join_document_facts(
            distinct_sets.select("doc_id", "n_shingles", "sketch"),
            candidate_ids,
            "left_semi",
        )
    )
    texts = materialize_table(join_document_facts(texts, candidate_ids, "left_semi"))

    def update_components(
        tiles: DataFrame, components: DataFrame, quota: int
    ) -> tuple[DataFrame, DataFrame]:
        """Verify up to `quota` candidates per document. Return the updated components and the documents over quota."""
        candidates = materialize_table(
            _generate_candidate_pairs(
                tiles.join(sketches, "doc_id"), similarity, quota + 1
            )
        )
        edges = _verify_candidate_pairs(
            candidates.filter(F.col("rank") <= quota), texts, similarity
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges)).toDF(
                "doc_id", "component"
            )
        return components, candidates.filter(F.col("rank") > quota).select(
            "doc_id", F.lit(True).alias("held_back")
        )

    # Comparing within blocks takes linear time and almost fully connects a large cluster of near-duplicates.
    empty_components, quota = (
        candidate_ids.withColumn("component", F.col("doc_id")).limit(0),
        _FIRST_QUOTA,
    )
    components, over_quota_docs = update_components(
        _blocks(members, block_rows), empty_components, quota
    )
    remaining = _filter_unresolved_buckets(
        _with_components(
            members, components, over_quota_docs, F.col("size") > block_rows
        )
    )
    if not remaining.isEmpty():
        remaining = _filter_unresolved_buckets(
            _merge_dominated_buckets(
                _prune_hot_buckets(remaining, texts, similarity, block_rows)
            )
        )
    while not remaining.isEmpty():
        quota *= _QUOTA_GROWTH
        components, over_quota_docs = update_components(
            _pairs_of_blocks(remaining, block_rows), components, quota
        )
        if over_quota_docs.isEmpty():
            break
        remaining = _filter_unresolved_buckets(
            _with_components(remaining, components, over_quota_docs, F.lit(False))
        )
    return components


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return `bucket`, `size` and `doc_id` for buckets with multiple members, deduplicating buckets by membership."""
    entries = distinct_sets.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    )
    buckets = (
        bucket_stats.filter(F.col("size") > 1)
        .groupBy("size", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_sizes = materialize_table(
        buckets.select("bucket", "size", F.col("size").alias("members"))
    )
    return materialize_table(
        lookup_join(
            entries,
            measure_table_size(bucket_sizes),
            ["bucket"],
            "inner",
            frequency="members",
        )
    )


def _with_components(
    members: DataFrame,
    components: DataFrame,
    over_quota_docs: DataFrame,
    is_partially_compared: Column,
) -> DataFrame:
    """Add each member's `component`, and flag it as `unsettled` if it may still have unchecked edges."""
    doc_status = components.join(over_quota_docs, "doc_id", "full")
    joined = join_document_facts(
        members.select("bucket", "doc_id", is_partially_compared.alias("unsettled")),
        materialize_table(doc_status),
        "left",
    )
    return joined.select(
        "bucket",
        "doc_id",
        _component_or_doc_id(),
        F.coalesce("held_back", "unsettled").alias("unsettled"),
    )


def _merge_dominated_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same majority component, since a cluster's per-band buckets mostly overlap."""
    is_dominated = 2 * F.col("outsiders") < F.col("size")
    bucket = (
        F.when(is_dominated, F.xxhash64("largest"))
        .otherwise(F.col("bucket"))
        .alias("bucket")
    )
    return (
        members.select(bucket, "doc_id", "component")
        .distinct()
        .withColumn("unsettled", F.lit(True))
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Materialize the members of `unsettled` buckets that span multiple components.

    Each row gets its bucket's `size`, `largest` component and count of members outside that component (`outsiders`).
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.max("unsettled").alias("unsettled")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("n").alias("members"),
        F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max_by("component", "n").alias("largest"),
        F.max("unsettled").alias("unsettled"),
    )
    unresolved = materialize_table(
        bucket_stats.filter(F.col("unsettled") & (F.col("outsiders") > 0)).drop(
            "unsettled"
        )
    )
    return materialize_table(
        lookup_join(
            members,
            measure_table_size(unresolved),
            ["bucket"],
            "inner",
            frequency="members",
        )
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Drop members of hot buckets that have too many unique shingles to match any other member.

    Widely shared boilerplate can put many documents in one bucket without making them near-duplicates.
    """
    is_hot = F.col("outsiders") > _HOT_BUCKET_BLOCKS * block_rows
    hot_members = members.filter(is_hot)
    if hot_members.isEmpty():
        return members

    def hash_shingles(text_slice: pa.Array) -> pa.Array:
        shingles, offsets = similarity.hashed_sets(text_slice)
        return to_list_array(shingles.view(np.int64), offsets)

    hashes = map_texts(hash_shingles, "array<bigint>", F.col("text")).alias("hashes")
    shingle_sets = join_document_facts(
        texts, materialize_table(hot_members.select("doc_id").distinct()), "left_semi"
    ).select("doc_id", hashes)
    entries = shingle_sets.select(
        "doc_id",
        F.array_size("hashes").alias("n"),
        F.explode_outer("hashes").alias("shingle"),
    )
    doc_frequencies = entries.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.max("doc_id").alias("doc_id"),
        F.max("n").alias("n"),
    )
    unique_counts = (
        doc_frequencies.filter(F.col("holders") == 1).groupBy("doc_id", "n").count()
    )
    unmatchable_docs = unique_counts.filter(
        100 * (F.col("n") - F.col("count"))
        < similarity.percent * F.col("n").cast("bigint")
    )
    return join_document_facts(
        hot_members, materialize_table(unmatchable_docs.select("doc_id")), "left_anti"
    ).unionByName(members.filter(~is_hot))


def _blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that compare each block of a bucket with itself."""
    block = _assign_block("size", block_rows)
    return _tile_rows(
        members.withColumn("component", F.col("doc_id")),
        block,
        block,
        asks=True,
        answers=True,
    )


def _pairs_of_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that compare each block of members outside a bucket's largest component with all of its blocks."""
    outside_largest = members.filter(F.col("component") != F.col("largest"))
    query_rows = _tile_rows(
        outside_largest,
        _assign_block("outsiders", block_rows),
        _explode_blocks("size", block_rows),
        asks=True,
    )
    target_rows = _tile_rows(
        members,
        _explode_blocks("outsiders", block_rows),
        _assign_block("size", block_rows),
        answers=True,
    )
    return query_rows.union(target_rows)


def _tile_rows(
    members: DataFrame,
    row_block: Column,
    column_block: Column,
    asks: bool = False,
    answers: bool = False,
) -> DataFrame:
    role_flags = [F.lit(asks).alias("asks"), F.lit(answers).alias("answers")]
    return members.select(
        "bucket",
        row_block.alias("row"),
        column_block.alias("column"),
        "doc_id",
        "component",
        *role_flags
    )


def _assign_block(count: str, block_rows: int) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.ceil(F.col(count) / block_rows))


def _explode_blocks(count: str, block_rows: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / block_rows) - 1))


def _component_or_doc_id() -> Column:
    return F.coalesce("component", "doc_id").alias("component")


def _generate_candidate_pairs(
    tiles: DataFrame, similarity: Similarity, limit: int
) -> DataFrame:
    """Return `doc_id`, `partner` and `rank` for each document's `limit` closest candidates that pass the sketch filter."""

    def find_tile_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.hstack(
                [
                    _closest_in_tile(tile.values, similarity, limit)
                    for tile in batch["members"]
                ]
            )
            yield pa.record_batch(list(pairs), ["doc_id", "partner", "difference"])

    member = F.struct("doc_id", "component", "n_shingles", "asks", "answers", "sketch")
    grouped = tiles.groupBy("bucket", "row", "column").agg(
        F.collect_list(member).alias("members")
    )
    candidates = grouped.select("members").mapInArrow(
        find_tile_candidates, "doc_id bigint, partner bigint, difference bigint"
    )
    distinct_pairs = candidates.groupBy("doc_id", "partner").agg(
        F.max("difference").alias("difference")
    )
    return top_k_per_group(
        distinct_pairs, limit, -F.col("difference"), "partner", "rank", by=["doc_id"]
    )


def _closest_in_tile(
    members: pa.StructArray, similarity: Similarity, limit: int
) -> np.ndarray:
    """Return a (3, n) array of query ids, candidate ids from other components, and set difference lower bounds."""
    *fields, sketches = members.flatten()
    ids, components, sizes, is_query, is_target = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    bits = fold_sketches(sketches.to_pylist())
    targets = np.flatnonzero(is_target)
    targets = targets[np.argsort(ids[targets])]
    target_bits = np.ascontiguousarray(bits[targets].T)
    target_sizes = sizes[targets]
    target_components = components[targets]

    pairs = [np.empty((3, 0), np.int64)]
    for query_idx in np.flatnonzero(is_query):
        hamming_distance = np.bitwise_count(target_bits ^ bits[query_idx, :, None]).sum(
            axis=0, dtype=np.int64
        )
        difference = np.maximum(
            hamming_distance, np.abs(target_sizes - sizes[query_idx])
        )
        may_match = similarity.allows(target_sizes + sizes[query_idx], difference)
        candidates = np.flatnonzero(
            may_match & (target_components != components[query_idx])
        )
        if len(candidates):
            closest = candidates[
                np.argsort(difference[candidates], kind="stable")[:limit]
            ]
            pairs.append(
                np.array(
                    [
                        np.full(len(closest), ids[query_idx]),
                        ids[targets[closest]],
                        difference[closest],
                    ]
                )
            )
    return np.hstack(pairs)


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets are similar.

    Each `doc_id` has few candidates, but the `partner` join key can be heavily skewed.
    """
    pair_key = F.least("doc_id", "partner"), F.greatest("doc_id", "partner")
    pairs = candidates.groupBy(*pair_key).agg(
        *[F.max_by(name, "doc_id").alias(name) for name in ("doc_id", "partner")]
    )
    partner_texts = measure_table_size(texts.toDF("partner", "partner_text"))
    text_pairs = lookup_join(
        pairs.select("doc_id", "partner"), partner_texts, ["partner"], "inner"
    ).join(texts, "doc_id")
    return materialize_table(
        text_pairs.filter(_compare_texts(similarity.holds)).select("doc_id", "partner")
    )


def _compare_texts(predicate: Callable[[bytes, bytes], bool]) -> Column:
    @F.arrow_udf("boolean")
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                predicate(left.as_py(), right.as_py())
                for left, right in zip(left_texts, right_texts)
            ],
            pa.bool_(),
        )

    return compare(F.col("text").cast("binary"), F.col("partner_text").cast("binary"))
