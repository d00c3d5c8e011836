"""Corpus-wide line deduplication, by exact match or small edit distance.

Exact duplicates are collapsed first. The distinct lines are then joined on their segment hashes, and only lines with a
matching key are re-read and compared. Only built-in functions are used, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.binding import bind_once
from foldsmith.llm import edit_distance
from foldsmith.llm.corpus import (
    join_document_facts,
    measure_table_size,
    materialize_table,
    deduplicate_by_doc_id,
)
from foldsmith.llm.witnesses import HOT_KEY_THRESHOLD, find_similar_lines
from foldsmith.operators.lookup import lookup_join
from foldsmith.session import session_settings

MAX_DISTANCE = 2
MIN_LENGTH = 10

_WHITE_SPACE = "\x20\x09\x0b\x0c\x0d"
# The JVM does not JIT-compile methods above this size, and Spark would fuse all of a line's keys into one method.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def dedup_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_length: int = MIN_LENGTH,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original `n_lines`, `n_removed` and `links`.

    Lines are split on line feeds, numbered from 0, and ordered by document id and line number. A line is removed if it
    equals an earlier one, or if both have at least `min_length` characters and are within `max_distance` edits, even
    if the earlier line is also removed. Blank lines are kept.

    `links` records why lines were removed, as (`line_no`, `other_doc_id`, `other_line_no`, `distance`). A first
    occurrence links to the first occurrence of every earlier similar line, so each pair of similar texts appears once.
    An exact duplicate links to its own first occurrence, which represents it in those pairs.

    A null text stays null and has no lines. Rows with a null id are dropped, and rows that share an id count as one
    document. Other columns are ignored, and an empty table gives an empty result. Lines are compared in full, so a
    task's memory usage grows with its longest line.
    """
    if min_length <= max_distance:
        raise ValueError("lines must be longer than the distance that they may have")
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    occurrences = _explode_lines(texts)
    keys = edit_distance.segment_keys(F.col("line"), F.col("length"), max_distance)
    by_content = occurrences.withColumn(
        "keys", F.when(F.col("length") >= min_length, keys)
    ).groupBy("digest", "check")
    aggregates = (
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    with session_settings(docs.sparkSession, _CODEGEN_CONF):
        distinct_lines = materialize_table(by_content.agg(*aggregates))

    similar = find_similar_lines(
        _read_lines(texts, _find_key_collisions(distinct_lines, max_distance)),
        max_distance,
        crowd,
    )
    link = F.struct(
        "place.line_no",
        F.col("other.doc_id").alias("other_doc_id"),
        F.col("other.line_no").alias("other_line_no"),
        "distance",
    )
    by_document = (
        _link_exact_duplicates(occurrences, distinct_lines)
        .union(similar)
        .groupBy("place.doc_id")
    )
    links = materialize_table(
        by_document.agg(F.sort_array(F.collect_list(link)).alias("links"))
    )
    # Most documents have links, so this table is never small enough to be worth a broadcast size check.
    return _remove_duplicate_lines(
        texts.join(links.hint("shuffle_hash"), "doc_id", "left")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position (`place`) and two hashes that jointly identify its text."""
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    return lines.filter(F.ltrim("line", F.lit(_WHITE_SPACE)) != "").select(
        F.struct("doc_id", "line_no").alias("place"),
        "line",
        F.length("line").alias("length"),
        F.xxhash64("line").alias("digest"),
        F.xxhash64(F.lit(1), "line").alias("check"),
    )


def _link_exact_duplicates(
    occurrences: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Link each exact duplicate of a line to its first occurrence."""
    duplicates = distinct_lines.filter(F.col("copies") > 1).select(
        "digest", "check", "copies", F.col("place").alias("other")
    )
    matches = lookup_join(
        occurrences.select("digest", "check", "place"),
        measure_table_size(materialize_table(duplicates)),
        ["digest", "check"],
        "inner",
        frequency="copies",
    )
    return matches.filter(F.col("place") != F.col("other")).select(
        "place", "other", F.lit(0).alias("distance")
    )


def _find_key_collisions(distinct_lines: DataFrame, max_distance: int) -> DataFrame:
    """Return each line's `place` once per segment key on which it collides with another line."""
    entries = distinct_lines.select(
        "place", F.posexplode("keys").alias("number", "key")
    )
    key_counts = entries.groupBy("key").agg(
        F.count("*").alias("entries"), F.min("number").alias("number")
    )
    shared_keys = materialize_table(
        key_counts.filter(
            (F.col("number") <= max_distance) & (F.col("entries") > 1)
        ).drop("number")
    )
    return lookup_join(
        entries.drop("number"),
        measure_table_size(shared_keys),
        ["key"],
        "inner",
        frequency="entries",
    ).select("place")


def _read_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the `line` at each distinct `place`."""
    line_numbers = materialize_table(
        positions.groupBy("place.doc_id").agg(
            F.collect_set("place.line_no").alias("line_no")
        )
    )
    selected = join_document_facts(texts, line_numbers, "inner").withColumn(
        "line", _select_lines(_split_lines(), F.col("line_no"))
    )
    lines = selected.select("doc_id", F.inline(F.arrays_zip("line_no", "line")))
    return lines.select(F.struct("doc_id", "line_no").alias("place"), "line")


def _remove_duplicate_lines(docs_with_links: DataFrame) -> DataFrame:
    links = F.coalesce("links", F.array())
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), n_lines - 1), links["line_no"]
    )
    return docs_with_links.withColumn("lines", _split_lines()).select(
        "doc_id",
        F.when(
            n_lines > 0,
            F.array_join(_select_lines(F.col("lines"), kept_line_numbers), "\n"),
        ).alias("text"),
        n_lines.alias("n_lines"),
        F.array_size(F.array_distinct(links["line_no"])).alias("n_removed"),
        links.alias("links"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    return bind_once(
        lambda bound_lines: F.transform(
            line_numbers, lambda line_no: F.get(bound_lines, line_no)
        ),
        lines,
    )
