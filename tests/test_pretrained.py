"""Tests for inference on full-length texts with a user-supplied Python function or ONNX model."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsmith.models.pretrained import TextModel
from foldsmith.plans.reports.inference import (
    apply_pretrained_models,
    embed_reports,
    score_reports,
)
from tests.odd_tables import HAZARD_REPORTS
from tests.support import collect_sorted_rows, run_sql, write_tables


def make_counting_model(window):
    """Build a stub model that returns each window's length and its count of '坏'."""
    return TextModel.from_function(
        lambda: lambda texts: np.array(
            [[len(text), text.count("坏")] for text in texts], float
        ),
        window,
    )


@pytest.fixture
def reports(spark):
    rows = [
        (1, "好好", "坏"),
        (2, "好好", "坏"),
        (3, None, None),
        (4, "坏", "好好好好好坏"),
    ]
    return spark.createDataFrame(rows, "id int, level_4 string, content string")


def test_scores_are_averaged_over_windows_covering_full_text(reports, either_size):
    scored_df = score_reports(reports, make_counting_model(5))
    assert collect_sorted_rows(scored_df.select("id", "score")) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0.5),
    ]


def test_both_text_columns_are_embedded(reports):
    assert collect_sorted_rows(
        embed_reports(reports, make_counting_model(128)).drop("level_4", "content")
    ) == [
        (1, [2, 0], [1, 1], pytest.approx(0.5**0.5)),
        (2, [2, 0], [1, 1], pytest.approx(0.5**0.5)),
        (3, [0, 0], [0, 0], 0),
        (4, [1, 1], [6, 1], pytest.approx(7 / 74**0.5)),
    ]


def encode_protobuf_message(*fields):
    """Encode `(field number, value)` pairs as a protobuf message. Integers and lengths must be below 16,384."""

    def encode_varint(value):
        return bytes([value] if value < 128 else [value & 127 | 128, value >> 7])

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


def make_embedding_model(embeddings):
    """Build a synthetic ONNX model that looks up `input_ids` in an embedding table."""
    float32, int64 = 1, 7

    def encode_value_info(name, elem_type):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, elem_type))))),
        )

    node = encode_protobuf_message(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    weights = encode_protobuf_message(
        *[(1, size) for size in embeddings.shape],
        (2, float32),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    inputs = encode_value_info(b"input_ids", int64)
    outputs = encode_value_info(b"vectors", float32)
    graph = encode_protobuf_message(
        (1, node), (2, b"lookup"), (5, weights), (11, inputs), (12, outputs)
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_onnx_mean_pooling_excludes_padding(spark, reports, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[PAD]": 0, "好": 1, "坏": 2}, "[PAD]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Split("", "isolated")
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        make_embedding_model(np.array([[9, 9], [6, 0], [0, 6]], np.float32))
    )

    model = TextModel.from_onnx(
        spark, str(tmp_path / "model.onnx"), str(tmp_path / "tokenizer.json")
    )
    result_df = model.apply(reports, vec=F.col("content")).select("id", "vec")
    assert collect_sorted_rows(result_df) == [
        (1, [0, 6]),
        (2, [0, 6]),
        (3, [0, 0]),
        (4, [5, 1]),
    ]


@pytest.fixture
def subword_models(tmp_path):
    """Write two models with identical file names, each with a character-level tokenizer that prepends [CLS]."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"[CLS]": 0, "a": 1, "b": 2}, [])
    )
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    for name, embeddings in (
        ("encoder", [[0, 0], [4, 0], [0, 4]]),
        ("classifier", [[0], [0], [8]]),
    ):
        (tmp_path / name).mkdir()
        tokenizer.save(str(tmp_path / name / "tokenizer.json"))
        (tmp_path / name / "model.onnx").write_bytes(
            make_embedding_model(np.array(embeddings, np.float32))
        )
    return str(tmp_path / "encoder"), str(tmp_path / "classifier")


def test_job_runs_two_models_with_identical_file_names(spark, subword_models, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", hazard_reports=[(1, None, None, None, "aaa", "abb", None)]
    )
    result_df = apply_pretrained_models(
        spark, data_dir, *[f"{model_dir}/model.onnx" for model_dir in subword_models]
    )
    assert collect_sorted_rows(result_df) == [
        (1, 3, 1, [3, 0], [1, 2], pytest.approx(5**-0.5), 4)
    ]


def test_long_word_windows_fit_max_length_and_cover_all_tokens(spark, subword_models):
    model_dir = subword_models[0]
    model = TextModel.from_onnx(
        spark, f"{model_dir}/model.onnx", f"{model_dir}/tokenizer.json", window=11
    )
    windows = [
        json.loads(ids)
        for ids in spark.range(1).select(model.cut(F.lit("a" * 500 + "b"))).first()[0]
    ]
    assert all(len(ids) <= 11 and ids[0] == 0 for ids in windows)
    assert windows[0][1:3] + [token_id for ids in windows for token_id in ids[3:]] == [
        1
    ] * 500 + [2]


def test_stored_models_match_unbatched_inference(spark, tiny_dir, tmp_path):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    files = dict(
        zip(
            *run_sql("SELECT file_name, file_bytes FROM text_model_files", tiny_dir)
            .to_pydict()
            .values()
        )
    )
    tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
    encoder, classifier = (
        onnxruntime.InferenceSession(files[f"{name}.onnx"])
        for name in ("encoder", "classifier")
    )

    def run_unbatched(session, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        windows = [
            np.array([[2, *ids[start : start + 126], 3]])
            for start in (range(0, len(ids), 102) if ids[126:] else [0])
        ]
        outputs = [
            session.run(
                None, {"input_ids": window, "attention_mask": np.ones_like(window)}
            )[0][0]
            for window in windows
        ]
        return len(ids), len(windows), np.mean(outputs, axis=0, dtype=float)

    boundary_reports = [
        (-size, None, None, None, "无", ("检查通道" * 60)[:size], 0)
        for size in (126, 127, 204, 205)
    ]
    reports = sorted(HAZARD_REPORTS + boundary_reports)
    data_dir = write_tables(
        tmp_path, hazard_reports=reports, text_model_files=list(files.items())
    )
    for row, (*_, standard, content, _) in zip(
        sorted(apply_pretrained_models(spark, data_dir).collect()), reports
    ):
        *counts, logits = run_unbatched(classifier, content)
        assert [row.n_tokens, row.n_windows, row.score] == [
            *counts,
            pytest.approx(logits[1], abs=1e-5),
        ]
        vectors = [run_unbatched(encoder, text)[2] for text in (standard, content)]
        np.testing.assert_allclose([row.l4_vec, row.ct_vec], vectors, atol=1e-5)


def test_windows_are_batched_by_length(spark):
    def get_padded_lengths(texts):
        return np.full((len(texts), 1), float(max(map(len, texts))))

    # One text in twenty is long, so nearly every batch of unsorted windows would be padded to that length.
    texts_df = spark.range(20_000).selectExpr(
        "concat(repeat('a', IF(id % 20 = 0, 95, 5)), lpad(id, 5, '0')) AS text"
    )
    padded_df = TextModel.from_function(lambda: get_padded_lengths).apply(
        texts_df, padded=F.col("text")
    )
    assert padded_df.agg(F.avg(F.col("padded")[0])).first()[0] < 50
