"""Test token alignment against a reference that tokenizes full texts and uses sets instead of galloping search."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm.alignment import TokenAligner, align_texts, galloping_search
from foldsmith.llm.spelling import TokenBytesEncoder
from foldsmith.llm.tokenizer import Tokenizer
from tests.llm.corpora import documents, generate_text, with_edge_case_rows


@pytest.fixture(scope="module")
def files():
    return Tokenizer.load(jobs.BYTE_TOKENIZER), Tokenizer.load(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def encoders(files):
    return [TokenBytesEncoder(file.source, file.is_json) for file in files]


@pytest.fixture(scope="module")
def library_tokens(files):
    """Return a function that computes a text's token IDs and end byte offsets with both tokenizer libraries."""
    a_tokenizer = tokenizers.Tokenizer.from_buffer(files[0].source)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=files[1].source)
    token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(b_tokenizer.id_to_piece, range(b_tokenizer.vocab_size()))
        )
    ]

    def tokenize(text):
        b_ids = b_tokenizer.encode(text or "")
        if (
            not text
            or b"".join(token_bytes[token_id] for token_id in b_ids)
            != f" {text}".encode()
        ):
            return [], [], [], []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ends = list(accumulate(len(token_bytes[token_id]) for token_id in b_ids))
        return encoded.ids, list(accumulate(map(len, encoded.tokens))), b_ids, b_ends

    return tokenize


def reference_stops(a_ends, b_ends):
    common_ends = set(a_ends) & set(b_ends)
    return [
        [index + 1 for index, end in enumerate(ends) if end in common_ends]
        for ends in (a_ends, b_ends)
    ]


def reference_alignment(a_ids, a_ends, b_ids, b_ends):
    overlaps = [
        [
            index
            for index, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
            if b_start < a_end and a_start < b_end
        ]
        for a_start, a_end in pairwise([0, *a_ends])
    ]
    ranges = [indices[0] for indices in overlaps], [
        indices[-1] + 1 for indices in overlaps
    ]
    return [
        a_ids,
        b_ids,
        *reference_stops(a_ends, b_ends),
        sorted(set(a_ends) & set(b_ends)),
        *ranges,
    ]


def reference_ratings(rows, library_tokens):
    grouped = []
    for doc_id, text in rows:
        a_ids, a_ends, b_ids, b_ends = library_tokens(text)
        groups_by_tokenizer = [
            [ids[start:stop] for start, stop in pairwise([0, *stops])]
            for ids, stops in zip((a_ids, b_ids), reference_stops(a_ends, b_ends))
        ]
        grouped.append(
            (doc_id, len(a_ids), len(b_ids), list(zip(*groups_by_tokenizer)))
        )
    counts = Counter((a[-1], b[-1]) for *_, groups in grouped for a, b in groups)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    for *doc_fields, groups in grouped:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sums = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        yield *doc_fields, len(groups), len(
            links
        ), *sums, serialised and hashlib.sha256(serialised.encode()).hexdigest()


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=200), st.data())
def test_galloping_search_matches_binary_search(values, data):
    values = np.sort(values)
    targets = np.arange(values[-1] + 1)
    start_indices = np.full(len(targets), data.draw(st.integers(0, len(values) - 1)))
    actual = galloping_search(
        values, targets, start_indices, np.full(len(targets), len(values) - 1)
    )
    assert (
        actual.tolist()
        == np.maximum(np.searchsorted(values, targets), start_indices).tolist()
    )


FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0 　é消🙂▁.7\x00",
    " ",
    "  ",
    "the",
    "'s",
    "ing",
    "<s>",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_edge_case_alignments_match_reference_in_both_directions(
    encoders, library_tokens, texts
):
    column = pa.array(texts, pa.large_string())
    tokens = [library_tokens(text) for text in texts]
    for direction, expected in (
        (1, tokens),
        (-1, [(*encoding[2:], *encoding[:2]) for encoding in tokens]),
    ):
        actual = [
            list(row.values())
            for part in align_texts(column, *encoders[::direction])
            for row in part.to_pylist()
        ]
        assert actual == [reference_alignment(*encoding) for encoding in expected]


def test_align_returns_full_alignments_as_dataframe(spark, files, library_tokens):
    rows = [(1, generate_text(1, 300)), (2, None), (3, "消防 " * 90), (4, "a ▁ b")]
    actual = TokenAligner(spark, *files).align(documents(spark, rows)).collect()
    assert sorted(map(list, actual)) == [
        [doc_id, *reference_alignment(*library_tokens(text))] for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [
        with_edge_case_rows([generate_text(2, 400_000), "a ▁ b", "tie "]),
        [(1, None)],
        [],
    ],
    ids=len,
)
def test_rate_links_handles_edge_case_rows(spark, files, library_tokens, rows):
    aligner = TokenAligner(spark, *files)
    actual = aligner.rate_links(aligner.link(documents(spark, rows))).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_ratings(rows, library_tokens)
    )


def test_rejects_tokenizer_that_drops_bytes(spark, files, tokenizer):
    with pytest.raises(ValueError, match="plain bytes"):
        TokenAligner(spark, tokenizer, files[1])


def test_alignment_job_matches_reference(spark, small_dir, library_tokens):
    rows = pd.read_parquet(f"{small_dir}/documents.parquet")[
        ["doc_id", "text"]
    ].itertuples(index=False)
    actual = jobs.align_document_tokens(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_ratings(rows, library_tokens)
    )
