"""The pipeline drops injected junk and duplicates, retains clean documents and packs them into sequences."""

import base64
import random

import pandas as pd
import pytest

import corpus_pipeline
from foldsmith.llm.corpus import read_input, materialize_table
from tests.llm.corpora import documents, generate_text, with_edge_case_rows


def test_each_stage_drops_its_injected_row_and_retains_clean_documents(
    spark, small_dir, library_ids, tmp_path
):
    sample, labels = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean = sample.merge(labels).query("quality == 1")
    original = clean.query("2000 < n_chars < 4000").sort_values("doc_id").text.iloc[0]
    # Synthetic junk and duplicates, keyed by the stage that must drop them.
    injected = {
        "language_id": "12 34 56 !!",
        "quality": "the " * 400,
        "exact_dedup": original.replace(" ", "", 1),
        "near_dedup": f"{original} the",
    }
    ids = {name: 10_000 + i for i, name in enumerate(injected)}
    corpus = pd.concat(
        [sample, pd.DataFrame({"doc_id": ids.values(), "text": injected.values()})],
        ignore_index=True,
    )
    corpus.assign(n_chars=corpus.text.str.len()).to_parquet(
        tmp_path / "documents.parquet"
    )

    docs = read_input(spark, str(tmp_path), "documents")
    texts = corpus.set_index("doc_id").text
    remaining_ids = set(corpus.doc_id)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, small_dir))
        output = docs.toPandas()
        dropped_ids, remaining_ids = remaining_ids - set(output.doc_id), set(
            output.doc_id
        )
        assert (
            list(output.columns) == list(sample.columns)
            and output.text.tolist() == texts[output.doc_id].tolist()
        )
        assert dropped_ids & set(ids.values()) == {ids[name]}
        assert name.endswith("dedup") or len(
            dropped_ids & set(clean.doc_id)
        ) <= 0.01 * len(clean)

    packed_df = (
        corpus_pipeline.pack_sequences(spark, docs, small_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(packed_df.collect()) == {
        doc_id: len(library_ids(texts[doc_id])) + 1 for doc_id in remaining_ids
    }
    assert len(remaining_ids) > 0.7 * len(sample)


def test_language_filter_drops_non_latin_scripts_and_base64(spark, small_dir):
    # Synthetic inputs: random letters from five scripts, plus base64-encoded random bytes.
    rng = random.Random(0)
    scripts = [
        " ".join(map(chr, range(start, start + 20)))
        for start in (0x4E00, 0x3B1, 0x915, 0x627, 0x430)
    ]
    texts = [
        *(generate_text(1, 80, letters) for letters in scripts),
        base64.b64encode(rng.randbytes(900)).decode(),
    ]
    docs = read_input(spark, small_dir, "documents")
    injected_df = documents(spark, list(enumerate(texts, start=10_000))).select(
        "doc_id", "text"
    )
    result_df = corpus_pipeline.filter_language(
        spark, docs.unionByName(injected_df, allowMissingColumns=True), small_dir
    )
    ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    assert max(ids) < 10_000 and len(ids) >= 0.99 * docs.count()


def test_trained_filters_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    rows = with_edge_case_rows(
        [generate_text(seed, 60) if seed % 2 else "kaka " * 60 for seed in range(40)]
    )
    docs = documents(
        spark,
        [(*row, "aa" if (row[0] or 0) < 40 else None) for row in rows],
        ", lang string",
    )
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(40)] + [(41, None)], "doc_id bigint, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    result_df = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_table(stage(spark, result_df, str(tmp_path)))
        assert result_df.columns == docs.columns
    assert sorted(
        row.doc_id for row in result_df.where("doc_id < 43").collect()
    ) == list(range(1, 40, 2))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (with_edge_case_rows(["a b", "a  b", "A B"]), {1, 6, 7, 9, 10, 11, 12, 13}),
        ([], set()),
    ],
)
def test_pipeline_handles_edge_case_rows_without_labels(
    spark, tmp_path, rows, expected
):
    docs = documents(
        spark, [(*row, None, None) for row in rows], ", lang string, n_chars bigint"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == expected
