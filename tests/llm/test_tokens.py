"""Tests that tokenization, token counts and packing match the tokenizer libraries run on full texts."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm import tokenizer as tokenizer_module
from foldsmith.llm.arrays import Chunks
from foldsmith.llm.packing import assemble_sequences, pack
from foldsmith.llm.token_counts import CountCache, count_tokens
from foldsmith.llm.tokenizer import ChunkCache, Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    max_text_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [*"aJsStT eé É'.<|>19\ň̸́ ß中", "<|endoftext|>", "<|EndOfText|>", "'ll"]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encode(spark, tokenizer):
    return tokenizer.on_executors(spark)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, library_ids, texts):
    ids, offsets = encode(pa.array(texts, pa.large_string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library_ids(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("capacity", "asked"),
    [(1 << 20, ["a", "bb", "ccc"]), (0, ["a", "bb", "bb", "ccc"])],
)
def test_chunk_is_reencoded_only_after_cache_eviction(capacity, asked):
    seen = []
    cache = ChunkCache(
        lambda chunks: seen.extend(chunks) or [[len(chunk)] for chunk in chunks],
        capacity,
    )
    for distinct_chunks in (["a", "bb"], ["bb", "ccc"]):
        ids, _ = cache.encode(
            Chunks(pa.array(distinct_chunks), np.array([1, 0, 1]), np.array([0, 3]))
        )
    assert (ids.tolist(), sorted(seen)) == ([3, 2, 3], asked)


def test_chunk_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokenizer_module,
        "hash_strings",
        lambda strings: np.zeros(len(strings), np.uint64),
    )
    cache = ChunkCache(lambda chunks: [[len(chunk)] for chunk in chunks])
    for _ in range(2):
        assert cache.encode(
            Chunks(pa.array(["a", "bb"]), np.array([0, 1]), np.array([0, 2]))
        )[0].tolist() == [1, 2]


class TestPacking:
    @pytest.mark.parametrize("length", [7, 4096])
    def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
        self, spark, tokenizer, library_ids, length
    ):
        rows = with_edge_case_rows(
            [generate_text(seed, 10 ** (seed % 4)) for seed in range(12)]
        )
        packed_df = pack(documents(spark, rows), tokenizer, 2, length)
        expected = [
            (doc_id, position, id_)
            for doc_id, text in rows
            for position, id_ in enumerate([*library_ids(text), 2])
        ]

        actual = []
        for piece in packed_df.orderBy("sequence_id", "offset").collect():
            assert (piece.sequence_id, piece.offset) == divmod(len(actual), length)
            assert piece.length == min(
                length - piece.offset, piece.doc_tokens - piece.start
            )
            actual += [
                (piece.doc_id, position, id_)
                for position, id_ in enumerate(unpack(piece.ids), piece.start)
            ]
        assert actual == expected
        assert "Exchange hashpartitioning" not in get_physical_plan(packed_df)

        sequences = (
            assemble_sequences(packed_df, 9, length).orderBy("sequence_id").collect()
        )
        padded_ids = [id_ for *_, id_ in expected] + [9] * (-len(expected) % length)
        assert [
            id_ for sequence in sequences for id_ in unpack(sequence.ids)
        ] == padded_ids
        assert all(
            sum(boundary.length for boundary in sequence.boundaries)
            == sequence.n_tokens
            for sequence in sequences
        )

    def test_text_longer_than_slice_is_not_truncated(
        self, spark, tokenizer, library_ids
    ):
        sentence = generate_text(1, 100) + " "
        packed_df = pack(
            documents(spark, [(1, sentence * 5_000), (2, "end")]).coalesce(1),
            tokenizer,
            2,
        )
        assert collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")) == [
            (1, 5_000 * len(library_ids(sentence)) + 1),
            (2, 2),
        ]

    def test_empty_input_produces_no_sequences(self, spark, tokenizer):
        assert (
            assemble_sequences(pack(documents(spark, []), tokenizer, 2), 0).count() == 0
        )

    def test_job_checksums_pieces_and_writes_sequences(
        self, spark, tiny_dir, library_ids, tmp_path
    ):
        pieces = jobs.pack_documents(
            spark, tiny_dir, str(tmp_path / "sequences")
        ).collect()
        ids = (
            pd.read_parquet(f"{tiny_dir}/documents.parquet")
            .set_index("doc_id")
            .text.map(library_ids)
        )
        for piece in pieces:
            piece_ids = np.array([*ids[piece.doc_id], 2], "<u4")[
                piece.start : piece.start + piece.length
            ]
            assert piece.ids_crc32 == zlib.crc32(piece_ids.tobytes())
        assert pd.read_parquet(tmp_path / "sequences").n_tokens.sum() == ids.map(
            len
        ).sum() + len(ids)


class TestCounts:
    def test_encodes_only_distinct_uncached_texts(
        self, spark, tokenizer, library_ids, tmp_path, either_size
    ):
        cache = CountCache(spark, str(tmp_path))
        initial_rows = with_edge_case_rows(["a b", " a\n\nb ", "a b"])
        assert collect_sorted_rows(
            count_tokens(documents(spark, initial_rows), tokenizer, cache)
        ) == [
            (doc_id, len((text or "").encode()), len(library_ids(text)), False)
            for doc_id, text in max_text_by_id(initial_rows).items()
        ]
        # The three variants of 'a b' share one cache entry, as do the three texts with no words.
        assert cache.read(tokenizer).count() == 1 + len(EDGE_CASE_TEXTS) - 2

        second_run_df = count_tokens(
            documents(spark, [(1, "a\tb"), (2, "a b c")]), tokenizer, cache
        )
        assert collect_sorted_rows(second_run_df) == [(1, 3, 2, True), (2, 5, 3, False)]
        assert cache.read(tokenizer).count() == len(EDGE_CASE_TEXTS)

    def test_uses_cached_counts_only_from_committed_appends(
        self, spark, tokenizer, tmp_path
    ):
        cache = CountCache(spark, str(tmp_path))
        docs_df = documents(spark, [(1, "a b")])
        count_tokens(docs_df, tokenizer, cache)
        sentinel_df = cache.append(
            tokenizer, cache.read(tokenizer).selectExpr("digest", "-1L AS n_tokens")
        )
        assert count_tokens(docs_df, tokenizer, cache).first().n_tokens == -1
        (
            Path(sentinel_df.inputFiles()[0].removeprefix("file:")).parent / "_SUCCESS"
        ).unlink()
        assert count_tokens(docs_df, tokenizer, cache).first().n_tokens == 2

    def test_large_cache_lookup_shuffles_only_matching_entries(
        self, spark, tokenizer, tmp_path
    ):
        cache = CountCache(spark, str(tmp_path))
        entries_df = spark.range(5000).selectExpr(
            "unhex(sha2(string(id), 256)) AS digest", "id AS n_tokens"
        )
        cache.append(tokenizer, entries_df.union(entries_df))
        matched_df = cache.find(
            tokenizer, entries_df.where("n_tokens IN (3, 7)").select("digest")
        )
        plan = get_physical_plan(matched_df)
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
        assert collect_sorted_rows(matched_df.select("n_tokens")) == [(3,), (7,)]

    def test_cache_is_per_tokenizer_and_respects_whitespace_sensitivity(
        self, spark, tmp_path
    ):
        texts = ["a b", "a   b\n", *EDGE_CASE_TEXTS[1:]]
        bpe_tokenizer = Tokenizer.load("byte_bpe_50k.json")
        sentencepiece_tokenizer = Tokenizer.load(jobs.PIECE_MODEL)
        for tokenizer, encode in (
            (
                bpe_tokenizer,
                tokenizers.Tokenizer.from_buffer(bpe_tokenizer.source).encode,
            ),
            (
                sentencepiece_tokenizer,
                sentencepiece.SentencePieceProcessor(
                    model_proto=sentencepiece_tokenizer.source
                ).encode,
            ),
        ):
            counts_df = count_tokens(
                documents(spark, list(enumerate(texts))),
                tokenizer,
                CountCache(spark, str(tmp_path)),
            )
            assert [row[2] for row in collect_sorted_rows(counts_df)] == [
                len(encode(text)) for text in texts
            ]

    def test_empty_input_writes_no_cache_entries(self, spark, tokenizer, tmp_path):
        assert (
            count_tokens(
                documents(spark, []), tokenizer, CountCache(spark, str(tmp_path))
            ).count()
            == 0
        )
        assert not any(tmp_path.iterdir())

    def test_job_flags_long_documents(self, spark, tiny_dir, library_ids):
        texts = (
            pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id").text
        )
        expected = [(len(ids), len(ids) > 2048) for ids in map(library_ids, texts)]
        assert [
            row[2:4]
            for row in collect_sorted_rows(jobs.count_document_tokens(spark, tiny_dir))
        ] == expected
