"""SentencePiece encoding and decoding of documents.

Texts are split at boundaries that no piece can span, and each worker caches the segmentation of each distinct chunk.
The sentencepiece library is only used to apply the model's character normalisation.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.llm import arrays
from foldsmith.llm.piece_model import SPACE, PieceModel, Segmenter
from foldsmith.llm.tokenizer import ChunkCache, Encoded
from foldsmith.session import broadcast_with_worker_cache

# Python's surrogateescape handler decodes each invalid UTF-8 byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_proto: bytes) -> DataFrame:
    """Encode each text in full and return `doc_id`, `ids`, `n_pieces` and `round_trip` (the ids decode to the text).

    `model_proto` is the content of a model file. No BOS or EOS id is added, and a null text has no ids. Every row is
    encoded, including duplicates and rows with a null `doc_id`. A text fails the round trip if normalisation changes
    it, it has unknown characters with no byte fallback, or it contains the model's whitespace marker.

    Other columns are ignored, and empty input returns an empty result. A task's memory grows with its longest text.
    """
    get_codec = _per_worker_codec(docs.sparkSession, model_proto)

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids, offsets = get_codec().encode(texts)
        fields = [
            arrays.to_list_array(ids.view(np.int32), offsets),
            pc.equal(get_codec().decode(ids, offsets), texts),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "round_trip"])

    encoded = arrays.map_texts(
        encode_slice, "ids array<int>, round_trip boolean", F.col("text")
    )
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.ids",
        F.array_size("encoded.ids").alias("n_pieces"),
        "encoded.round_trip",
    )


def decode_pieces(encoded: DataFrame, model_proto: bytes) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    Control ids produce no output, and a null list decodes to ''. Null or out-of-vocabulary ids are treated as the
    unknown id, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_codec = _per_worker_codec(encoded.sparkSession, model_proto)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = arrays.sizes_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        return get_codec().decode(
            pc.fill_null(id_lists.flatten(), -1).to_numpy(), offsets
        )

    return encoded.select("doc_id", decode_batch("ids").alias("text"))


class Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, source: bytes) -> None:
        self._model = model = PieceModel(source)
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=source
        ).normalize
        self._is_cut = ~model.joinable_bytes()
        segmenter = Segmenter(model)
        self._cache = ChunkCache(
            lambda chunks: [segmenter.encode(chunk) for chunk in chunks]
        )
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._after_space = {
            piece_id for piece, piece_id in model.ids.items() if piece.startswith(SPACE)
        }

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-null texts, collapsing consecutive unknown characters into a single unknown id."""
        normalized = pa.array(
            [self._normalize(text) for text in texts.to_pylist()], pa.large_string()
        )
        ids, offsets = self._cache.encode(
            arrays.split_at_byte_pairs(
                *arrays.get_text_buffers(normalized), self._is_cut
            )
        )
        is_unknown = ids == self._model.unknown_id
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, repeat_indices), offsets - np.searchsorted(
            repeat_indices, offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of `ids`, delimited by `offsets`, to a string."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        return pa.array(
            [self._text(piece_ids) for piece_ids in np.split(ids, offsets[1:])[:-1]],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        text_bytes = arrays.get_text_buffers(self._surfaces.take(ids))[0][
            self._added_spaces(ids) :
        ].tobytes()
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return text_bytes.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces added by the model."""
        model, n_spaces = self._model, 0
        for piece_id in ids if model.adds_space or model.trims_spaces else ():
            n_spaces += piece_id in self._after_space
            is_trimmed = model.trims_spaces and piece_id == model.ids.get(SPACE)
            if model.surfaces[piece_id] and not is_trimmed:
                break
        return n_spaces


def _per_worker_codec(spark: SparkSession, model_proto: bytes) -> Callable[[], Codec]:
    # Parse the model on the driver so that an unsupported one fails before any task starts.
    PieceModel(model_proto)
    return broadcast_with_worker_cache(spark, model_proto, Codec)
