"""Dictionary-based word segmentation for text without spaces, using forward maximum matching.

At each position, the token is the longest matching dictionary word, falling back to a full run of ASCII letters and
digits, then to a single code point. Nothing is normalized or dropped, so concatenating the tokens restores the text.
"""

import re
from collections.abc import Container, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.text import BASIC_TOKEN_PATTERN
from foldsmith.operators.lookup import lookup_join, measure_table
from foldsmith.operators.word_trie import WordTrie
from foldsmith.sources.folders import materialize

_PLAIN_TOKEN = re.compile(BASIC_TOKEN_PATTERN)

_WORDS = ("array<string>", pa.list_(pa.string()))
_TAGGED_WORDS = (
    "array<struct<word: string, pos_tag: string>>",
    pa.list_(pa.struct([("word", pa.string()), ("pos_tag", pa.string())])),
)


class Lexicon:
    """A tokenizer backed by a `(word, pos_tag)` dictionary table.

    A dictionary within the broadcast limit is broadcast once, making tokenization a projection. A larger one is
    joined to the substrings of each text, so each text receives only the few entries that occur in it.
    """

    def __init__(self, table: DataFrame):
        self._entries = measure_table(
            table.select("word", "pos_tag").filter(F.col("word") != "")
        )
        self._shared = None
        if self._entries.fits:
            entries = self._entries.table.toArrow().to_pydict()
            tags = dict(zip(entries["word"], entries["pos_tag"]))
            self._shared = table.sparkSession.sparkContext.broadcast(
                tuple(WordTrie.of(tags))
            )

    @property
    def table(self) -> DataFrame:
        """The dictionary entries as a DataFrame, for saving."""
        return self._entries.table

    def tokenize(
        self, df: DataFrame, text: Column, output_col: str, *, tagged: bool = False
    ) -> DataFrame:
        """Tokenize `text` into `output_col`, an array of strings, or of `(word, pos_tag)` structs if `tagged`."""
        text = F.coalesce(text, F.lit(""))
        if self._shared is None:
            return self._tokenize_by_join(df, text, output_col, tagged)
        broadcast_trie = self._shared
        spark_type, _ = _TAGGED_WORDS if tagged else _WORDS

        @F.arrow_udf(spark_type)
        def tokenize(texts: pa.Array) -> pa.Array:
            # Standards and boilerplate phrases repeat, so tokenize each distinct text only once per batch.
            encoded = texts.dictionary_encode()
            return (
                WordTrie(*broadcast_trie.value)
                .tokens(encoded.dictionary, tagged)
                .take(encoded.indices)
            )

        return df.withColumn(output_col, tokenize(text))

    def _tokenize_by_join(
        self, df: DataFrame, text: Column, output_col: str, tagged: bool
    ) -> DataFrame:
        spark_type, arrow_type = _TAGGED_WORDS if tagged else _WORDS

        @F.arrow_udf(spark_type)
        def tokenize(texts: pa.Array, entries: pa.Array) -> pa.Array:
            token_lists = []
            for row_text, row_entries in zip(texts.to_pylist(), entries.to_pylist()):
                tags = {entry["word"]: entry["pos_tag"] for entry in row_entries or ()}
                token_lists.append(
                    _tokenize(row_text, tags, _word_lengths_by_first_char(tags), tagged)
                )
            return pa.array(token_lists, arrow_type)

        keyed = df.withColumns({"_text": text, "_digest": F.sha2(text, 256)})
        joined = lookup_join(
            keyed,
            measure_table(
                self._entries_in(keyed.select("_digest", "_text").distinct())
            ),
            ["_digest"],
        )
        return joined.withColumn(output_col, tokenize("_text", "_entries")).drop(
            "_text", "_digest", "_entries"
        )

    def _entries_in(self, texts: DataFrame) -> DataFrame:
        """Return the dictionary entries that are substrings of each text, keyed by the text's digest."""
        lengths = self._entries.table.agg(F.collect_set(F.length("word"))).first()[0]
        lookaheads = [F.lit(f"(?s)(?=(.{{{length}}})).") for length in lengths]
        substrings = F.array_distinct(
            F.concat(
                *[F.regexp_extract_all("_text", pattern, 1) for pattern in lookaheads]
            )
        )
        matches = lookup_join(
            texts.select("_digest", F.explode(substrings).alias("word")),
            self._entries,
            ["word"],
            "inner",
        )
        return materialize(
            matches.groupBy("_digest").agg(
                F.collect_list(F.struct("word", "pos_tag")).alias("_entries")
            )
        )


def _word_lengths_by_first_char(words: Iterable[str]) -> dict[str, list[int]]:
    """Map each first character to its candidate word lengths, longest first."""
    lengths: dict[str, set[int]] = {}
    for word in words:
        lengths.setdefault(word[0], set()).add(len(word))
    return {
        first_char: sorted(word_lengths, reverse=True)
        for first_char, word_lengths in lengths.items()
    }


def _tokenize(
    text: str,
    tags: Mapping[str, str | None],
    lengths: Mapping[str, Sequence[int]],
    tagged: bool,
) -> list:
    tokens = _cut(text, tags, lengths)
    return [(token, tags.get(token)) for token in tokens] if tagged else tokens


def _cut(
    text: str, words: Container[str], lengths: Mapping[str, Sequence[int]]
) -> list[str]:
    tokens, start = [], 0
    while start < len(text):
        for length in lengths.get(text[start], ()):
            token = text[start : start + length]
            if token in words:
                break
        else:
            token = _PLAIN_TOKEN.match(text, start).group()
        tokens.append(token)
        start += len(token)
    return tokens
