"""Texts longer than one batch slice are processed in full, checked with texts that differ only at the end."""

import pytest
import sentencepiece

from foldsmith.llm import jobs
from foldsmith.llm.arrays import SLICE_BYTES
from foldsmith.llm.tokenizer import read_tokenizer_file
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def texts():
    prefix = "\n".join(generate_text(seed, 2_000) for seed in range(200))
    assert len(prefix) > SLICE_BYTES
    return [f"{prefix}\nthe end", f"{prefix}\nthe  end", f"{prefix}\nno end", "short"]


@pytest.fixture(scope="module")
def run(spark, texts, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("long")
    documents(spark, list(enumerate(texts))).coalesce(1).write.parquet(
        str(input_dir / "documents.parquet")
    )
    return lambda job, column: [
        row[1]
        for row in collect_sorted_rows(
            job(spark, str(input_dir)).select("doc_id", column)
        )
    ]


def test_token_counts(run, texts, library_ids):
    assert run(jobs.count_document_tokens, "n_tokens") == [
        len(library_ids(text)) for text in texts
    ]


def test_sentencepiece_ids(run, texts):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(jobs.PIECE_MODEL)
    )
    assert run(jobs.encode_document_pieces, "ids") == reference.encode(texts)


def test_shard_byte_counts(run, texts):
    assert run(jobs.shard_documents, "n_bytes") == list(map(len, texts))


def test_exact_and_near_duplicates(run):
    assert run(jobs.find_exact_duplicates, "keep_id") == [1, 1, 2, 3]
    assert run(jobs.find_near_duplicates, "component_id") == [0, 0, 0, 3]


def test_repeated_lines(run, texts):
    assert run(jobs.remove_repeated_lines, "text") == [
        texts[0],
        "the  end",
        "no end",
        "short",
    ]
