"""Text metrics, text comparison and keyword matching. Lengths and offsets are in code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.binding import constant_array, bind_once

# Regex character classes for common Chinese characters, clause delimiters and sentence delimiters.
CHINESE_CHAR_RANGE = "一-龥"
CLAUSE_DELIMITERS = ",，;；.。"
SENTENCE_DELIMITERS = "\n?!;？！。；…"

# Fallback token when no dictionary word matches: a run of ASCII letters and digits, or any single code point.
BASIC_TOKEN_PATTERN = r"(?s)[A-Za-z0-9]+|."

# One RFC 4180 field, quoted or unquoted.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def text_or_empty(col_name: str) -> Column:
    """Return the named column with nulls replaced by an empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def is_word(text: Column) -> Column:
    """Return whether the text contains a letter or number, rather than only punctuation and whitespace."""
    return text.rlike(r"[\p{L}\p{N}]")


def keep_script(text: Column, characters: str = CHINESE_CHAR_RANGE) -> Column:
    """Remove all characters outside the given character class."""
    return F.regexp_replace(text, f"[^{characters}]+", "")


def basic_tokenize(text: Column) -> Column:
    """Tokenize without a dictionary: one token per ASCII alphanumeric run and one per remaining character."""
    return F.regexp_extract_all(text, F.lit(BASIC_TOKEN_PATTERN), 0)


def split_sentences(text: Column) -> Column:
    """Split the text on newlines and sentence-ending punctuation."""
    return F.split(text, f"[{SENTENCE_DELIMITERS}]")


def clause_count(text: Column) -> Column:
    """Count the clauses longer than two characters, including whitespace."""
    return F.regexp_count(text, F.lit(f"[^{CLAUSE_DELIMITERS}]{{3,}}+"))


def longest_common_substring(first: Column, second: Column) -> Column:
    """Return the longest common substring; on ties, the earliest in the shorter string (`first` if same length).

    Advancing the end position by one can extend the best match by at most one character, so a single scan of the
    shorter string with one candidate per position is enough. This needs no Python UDF, but its runtime grows with
    the product of the lengths; use `substrings.longest_common_passage` for long texts.
    """

    def scan(shorter: Column, longer: Column) -> Column:
        def extend_match(best: Column, end: Column) -> Column:
            candidate = shorter.substr(end - F.length(best), F.length(best) + 1)
            return F.when(longer.contains(candidate), candidate).otherwise(best)

        ends = F.sequence(F.lit(1), F.length(shorter))
        return F.when(longer.contains(shorter), shorter).otherwise(
            F.aggregate(ends, F.lit(""), extend_match)
        )

    def scan_shorter(first: Column, second: Column) -> Column:
        in_order = F.length(first) <= F.length(second)
        return bind_once(
            scan,
            F.when(in_order, first).otherwise(second),
            F.when(in_order, second).otherwise(first),
        )

    return bind_once(scan_shorter, first, second)


def keyword_positions(text: Column, words: Sequence[str]) -> Column:
    """Return the zero-based offset of each keyword's first substring match, or -1 if not found."""
    keywords = constant_array(words, "string")
    return bind_once(
        lambda text: F.transform(keywords, lambda word: F.instr(text, word) - 1), text
    )


def keyword_flags(text: Column, words: Sequence[str]) -> Column:
    """Return one flag per keyword: 1 if it occurs as a substring, otherwise 0."""
    keywords = constant_array(words, "string")
    return bind_once(
        lambda text: F.transform(
            keywords, lambda word: text.contains(word).cast("int")
        ),
        text,
    )


def find_keywords(text: Column, words: Sequence[str]) -> Column:
    """Return the keywords that occur as substrings."""
    keywords = constant_array(words, "string")
    return bind_once(
        lambda text: F.filter(keywords, lambda word: text.contains(word)), text
    )


def count_flags(flags: Column) -> Column:
    """Count the 1s in an array of 0/1 flags."""
    return F.size(F.array_remove(flags, 0))


def count_vocabulary_matches(tokens: Column, vocabulary: Sequence[str]) -> Column:
    """Count the distinct tokens found in the vocabulary. Unlike the keyword functions, this matches whole tokens."""
    return F.size(
        F.filter(F.array_distinct(tokens), lambda token: token.isin(list(vocabulary)))
    )


def csv_fields(record: Column) -> Column:
    """Parse an RFC 4180 record into unquoted fields; null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(
        full_match(record, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"),
        F.transform(fields, unquote),
    )
