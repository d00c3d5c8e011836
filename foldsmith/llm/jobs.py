"""Jobs that run the operators on a data directory's `documents`, `labels`, `embeddings` and `conversations` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.llm import sharding
from foldsmith.llm.alignment import TokenAligner
from foldsmith.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from foldsmith.llm.corpus import read_input, materialize_table
from foldsmith.llm.exact_dedup import HashIndex
from foldsmith.llm.exact_search import ApproximationFile, quantize_vector
from foldsmith.llm.language import LanguageModel
from foldsmith.llm.line_dedup import dedup_lines
from foldsmith.llm.near_dedup import near_duplicates
from foldsmith.llm.neighbours import nearest_neighbours
from foldsmith.llm.packing import assemble_sequences, pack
from foldsmith.llm.pieces import encode_pieces
from foldsmith.llm.quality import QualityModel
from foldsmith.llm.shingles import Similarity
from foldsmith.llm.token_counts import CountCache, count_tokens
from foldsmith.llm.tokenizer import Tokenizer, read_tokenizer_file
from foldsmith.sources.folders import scratch_path

__all__ = [
    "align_document_tokens",
    "count_document_tokens",
    "encode_document_pieces",
    "find_exact_duplicates",
    "find_near_duplicates",
    "identify_languages",
    "pack_documents",
    "remove_repeated_lines",
    "repair_conversation_table",
    "score_document_quality",
    "search_embeddings",
    "search_embeddings_exactly",
    "shard_documents",
]

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PAD_ID = 0
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 64
TOKEN_LIMIT = 2048
NEIGHBOURS, QUERY_EVERY = 5, 50
INTEGER_SCALE = 256
MIN_QUALITY = 0.3


def pack_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece with its position and token id checksum.

    If `output_dir` is set, the padded sequences are written there.
    """
    pieces = packed_pieces(read_input(spark, data_dir, "documents"))
    if output_dir:
        assemble_sequences(pieces, PAD_ID).write.parquet(output_dir)
    return pieces.drop("ids")


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards, and return each one's location with the written text's size and checksum."""
    assigned = sharding.assign_shards(
        read_input(spark, data_dir, "documents"), sharding.build_lookup_table(SHARDS)
    )
    written = sharding.write_shards(assigned, output_dir or scratch_path(spark))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        "shard",
        "slot",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.crc32(text).alias("text_crc32"),
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 2,048 tokens.

    `output_dir` holds the cache; reuse it across runs to encode only new texts.
    """
    cache = CountCache(spark, output_dir or scratch_path(spark))
    counts = count_tokens(
        read_input(spark, data_dir, "documents"), Tokenizer.load(WORD_TOKENIZER), cache
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth id, among all embeddings."""
    vectors = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict(spark, F.col("text"))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their five-word shingles, directly or transitively."""
    return near_duplicates(
        read_input(spark, data_dir, "documents"), Similarity(percent=85)
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents that are identical apart from whitespace, and pick a canonical document per group.

    `output_dir` holds the index; reuse it to deduplicate later batches against earlier ones.
    """
    return HashIndex(spark, output_dir or scratch_path(spark)).insert(
        read_input(spark, data_dir, "documents")
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line within edit distance 2 of an earlier line, and report the matches."""
    return dedup_lines(read_input(spark, data_dir, "documents"))


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, and check that they decode back to the original text."""
    return encode_pieces(
        read_input(spark, data_dir, "documents"), read_tokenizer_file(PIECE_MODEL)
    )


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score the links by corpus frequency."""
    aligner = TokenAligner(
        spark, Tokenizer.load(BYTE_TOKENIZER), Tokenizer.load(PIECE_MODEL)
    )
    return aligner.rate_links(aligner.link(read_input(spark, data_dir, "documents")))


def repair_conversation_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair each conversation's turn order with minimum-cost edits, and report its violations and edits.

    If `output_dir` is set, the repaired turns are written there.
    """
    turns = read_input(spark, data_dir, "conversations")
    repaired = repair_conversations(turns)
    if output_dir:
        repaired = materialize_table(repaired)
        explode_repaired_turns(repaired).write.parquet(output_dir)
    return summarise_repairs(repaired, turns)


def search_embeddings_exactly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the five highest inner products for every fiftieth id, among all embeddings quantized to steps of 1/256.

    If `output_dir` is set, the approximation file is persisted there for later searches.
    """
    quantized = quantize_vector(F.col("embedding"), INTEGER_SCALE).alias("embedding")
    vectors = read_input(spark, data_dir, "embeddings").select("vec_id", quantized)
    index = ApproximationFile.build(vectors, output_dir or scratch_path(spark))
    return index.search(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents with the default tokenizer, and return the pieces with a CRC-32 of their token ids."""
    pieces = pack(docs, Tokenizer.load(WORD_TOKENIZER), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the `quality` labels. `n_chars` is the only metadata feature, to avoid source or language bias."""
    metadata_cols = [name for name in docs.columns if name == "n_chars"]
    return QualityModel.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label")), metadata_cols
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
