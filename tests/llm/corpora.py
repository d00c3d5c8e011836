"""Helpers for building small document tables. All texts, including the edge cases, are synthetic test data."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  two\tThree",
    "12 345, 6.78 -- ?!",
    "It's <|endoftext|>, not <|ENDOFTEXT|>; they've <s>said</s>.",
    "J̌ ǰ Été ́ a≮b ΟΔΟΣ İ ﬁ",
    "no break em\u0085next\x1cfile\x00null",
    "消防通道畅通。🙂👩‍🚒",
    "a" * 30_000,
]

# Column names that could collide with an operator's internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "score",
    "count",
    "kept",
    "key",
    "ids",
    "rank",
    "line",
    "length",
    "row",
    "label",
    "slot",
    "a.b",
]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, any extra columns and `CLASHING_COLUMNS`, in up to three partitions."""
    df = create_small_table(
        spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
    ).coalesce(3)
    return df.select("*", *[F.lit("clash").alias(name) for name in CLASHING_COLUMNS])


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate `texts` and `EDGE_CASE_TEXTS`, then append a duplicate row, a second row for ID 0 and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[-2], (0, None), (None, "a row without an id")]


def max_text_by_id(
    rows: Sequence[tuple[int | None, str | None]],
) -> dict[int, str | None]:
    """Return the lexicographically greatest text for each non-null ID."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1]))
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka ri to nu se mo la pe"
) -> str:
    """Generate `n_words` random words of one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
