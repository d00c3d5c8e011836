"""Test SentencePiece encoding and decoding using the reference library, brute force and round trips."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from foldsmith.llm import jobs
from foldsmith.llm.piece_model import PieceModel, Segmenter
from foldsmith.llm.pieces import Codec, decode_pieces, encode_pieces
from foldsmith.llm.tokenizer import read_tokenizer_file
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import collect_sorted_rows

BPE = read_tokenizer_file(jobs.PIECE_MODEL)
# Synthetic scores. No two segmentations tie, and the model has no byte-fallback pieces.
UNIGRAM_SCORES = {
    "▁": -1.0,
    "a": -2.1,
    "b": -2.33,
    "ab": -3.57,
    "ba": -4.9,
    "▁a": -2.71,
    "bab": -5.013,
    "cc": -6.0,
}


def encode_piece_record(text, score, piece_type):
    """Serialize a piece in the model's protobuf format; each field starts with a tag byte (number and wire type)."""
    utf8 = text.encode()
    payload = (
        bytes([0x0A, len(utf8)])
        + utf8
        + b"\x15"
        + np.float32(score).tobytes()
        + bytes([0x18, piece_type])
    )
    return b"\x0a" + bytes([len(payload)]) + payload


UNIGRAM = encode_piece_record("<unk>", 0, 2) + b"".join(
    encode_piece_record(*entry, 1) for entry in UNIGRAM_SCORES.items()
)


@pytest.fixture(scope="module")
def bpe():
    return Codec(BPE), SentencePieceProcessor(model_proto=BPE)


def encode_all(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.large_string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def iter_segmentations(text):
    if not text:
        yield []
    for piece in UNIGRAM_SCORES:
        if text.startswith(piece):
            yield from (
                [piece, *rest] for rest in iter_segmentations(text[len(piece) :])
            )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("theasino  .=-\n1é▁") | st.text() | st.integers(0, 70).map(" ".__mul__),
        min_size=1,
    )
)
def test_bpe_encoding_matches_sentencepiece(bpe, texts):
    codec, reference = bpe
    assert encode_all(codec, texts) == [reference.encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([0, 28705, 259]) | st.integers(3, 300) | st.integers(3, 31_999)
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(bpe, ids):
    codec, reference = bpe
    sequence = [1, *ids, 2]
    assert codec.decode(
        np.array(sequence), np.array([0, len(sequence)])
    ).to_pylist() == [reference.decode(sequence)]


@settings(deadline=None)
@given(st.text("ab▁", max_size=10))
def test_unigram_segmentation_maximizes_score(text):
    scores = [0.0, *UNIGRAM_SCORES.values()]
    actual = sum(
        scores[piece_id] for piece_id in Segmenter(PieceModel(UNIGRAM)).encode(text)
    )
    assert actual == pytest.approx(
        max(sum(map(UNIGRAM_SCORES.get, pieces)) for pieces in iter_segmentations(text))
    )


def test_unknown_character_and_extra_space_handling_matches_sentencepiece():
    codec = Codec(UNIGRAM)
    reference = SentencePieceProcessor(model_proto=UNIGRAM)
    texts = ["", "  abab   ba ", "xyz", "x", "acccb?", "中 中"]
    assert encode_all(codec, texts) == reference.encode(texts)
    assert codec.decode(*codec.encode(pa.array(texts))).to_pylist() == list(
        map(reference.decode, reference.encode(texts))
    )


def test_rejects_model_with_user_defined_pieces(spark):
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(
            documents(spark, []), UNIGRAM + encode_piece_record("<mark>", 0, 4)
        )


def test_encode_decode_round_trips_all_rows(spark, bpe):
    rows = with_edge_case_rows([generate_text(1, 50_000)])
    encoded_df = encode_pieces(documents(spark, rows), BPE)
    expected = [(doc_id, bpe[1].encode(text or "")) for doc_id, text in rows]
    assert [tuple(row) for row in encoded_df.collect()] == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]
    assert [row.text for row in decode_pieces(encoded_df, BPE).collect()] == [
        text or "" for _, text in rows
    ]


def test_handles_lossy_text_empty_input_and_invalid_ids(spark):
    assert not encode_pieces(documents(spark, [(1, "a▁b")]), BPE).first().round_trip
    assert encode_pieces(documents(spark, []), BPE).count() == 0
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, 32_000]), (3, [1, 258, 2])], "doc_id int, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(invalid_df, BPE)) == [
        (1, ""),
        (2, " ⁇  ⁇ "),
        (3, "�"),
    ]


def test_job_matches_sentencepiece(spark, tiny_dir, bpe):
    texts = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    assert [
        row[1]
        for row in collect_sorted_rows(jobs.encode_document_pieces(spark, tiny_dir))
    ] == bpe[1].encode(texts)
