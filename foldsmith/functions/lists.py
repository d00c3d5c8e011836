"""Column expressions for parsing JSON array strings and transforming arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.binding import bind_once
from foldsmith.functions.text import full_match

# JSON whitespace and number patterns. Possessive quantifiers keep matching iterative, regardless of array length.
_SPACE = r"[ \t\r\n]*+"
_INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_BIGINT_DIGITS = 19

# Models process long texts in sliding windows of this many tokens, with a stride of 80% of the window length.
WINDOW_LENGTH = 128
WINDOW_STRIDE = 102


def parse_integers(text: Column) -> Column:
    """A JSON array of integers as `array<bigint>`; null for any other text or for a value out of range."""
    return F.when(_is_json_array_of(text, _INTEGER), F.from_json(text, "array<bigint>"))


def parse_truncated(text: Column) -> Column:
    """A JSON array of numbers as `array<bigint>`, each truncated; null for any other text or a value out of range.

    The digits are cut as text: a double or a decimal would round some fractions up, and could take minutes to expand
    a huge exponent.
    """
    elements = F.split(
        F.regexp_replace(text, r"[\[\] \t\r\n]|\.[0-9]++(?![eE])", ""), ","
    )
    truncated = F.transform(
        elements,
        lambda x: F.when(F.lower(x).contains("e"), _expand_exponent(x)).otherwise(x),
    )
    in_range = bind_once(
        lambda values: F.when(~F.exists(values, F.isnull), values),
        truncated.try_cast("array<bigint>"),
    )
    return F.coalesce(
        parse_integers(text), F.when(_is_json_array_of(text, _NUMBER), in_range)
    )


def coalesce_empty_array(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def zip_events(items: Column, times: Column) -> Column:
    """Zip two arrays into `(time, pos, item)` structs that sort chronologically, truncating to the shorter array."""

    def zip_arrays(items: Column, times: Column) -> Column:
        truncated = F.slice(items, 1, F.least(F.size(items), F.size(times)))
        return F.transform(
            truncated,
            lambda item, pos: F.struct(
                times[pos].alias("time"), pos.alias("pos"), item.alias("item")
            ),
        )

    return bind_once(
        zip_arrays, coalesce_empty_array(items), coalesce_empty_array(times)
    )


def sort_items_by_time(events: Column) -> Column:
    """Return the items from `zip_events`, oldest first. Ties keep their original order."""
    return F.sort_array(events)["item"]


def element_from_end(
    items: Column, k: int, *, default: int = -1, repeat_oldest: bool = True
) -> Column:
    """Return the k-th item from the end, falling back to the first item (if `repeat_oldest`), then to `default`."""
    oldest = [F.get(items, 0)] if repeat_oldest else []
    return F.coalesce(F.try_element_at(items, F.lit(-k)), *oldest, F.lit(default))


def last_items(items: Column, length: int) -> Column:
    """Return the last `length` items, or all items if there are fewer."""
    return F.reverse(F.slice(F.reverse(items), 1, length))


def pad_left(indices: Column, length: int) -> Column:
    """Return the last `length` indices, left-padded with zeros."""
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), indices), -length, length)


def join_items(items: Column) -> Column:
    """Join the items into a space-separated string."""
    return F.array_join(items.cast("array<string>"), " ")


def drop_first_items(items: Column, n: int) -> Column:
    """Drop the first `n` items from the array."""
    return F.slice(items, n + 1, F.size(items))


def windows(
    items: Column, length: int = WINDOW_LENGTH, stride: int = WINDOW_STRIDE
) -> Column:
    """Split the array into sliding windows that start every `stride` items, or a single window if it fits in one."""

    def slice_windows(items: Column) -> Column:
        last_start = F.when(F.size(items) > length, F.size(items)).otherwise(1)
        starts = F.sequence(F.lit(1), last_start, F.lit(stride))
        return F.transform(starts, lambda start: F.slice(items, start, length))

    return bind_once(slice_windows, items)


def _expand_exponent(number: Column) -> Column:
    """Expand scientific notation to its integer part as a string, capped at 20 digits, which still overflows bigint."""

    def get_integer_part(mantissa: Column, exponent: Column) -> Column:
        digits = F.translate(mantissa, "-.", "")
        significant = F.ltrim(digits, F.lit("0"))
        point_pos = F.length(F.ltrim(F.substring_index(mantissa, ".", 1), F.lit("-")))
        width = (
            point_pos
            - F.length(digits)
            + F.length(significant)
            + exponent.cast("double")
        )
        padded = F.rpad(
            significant,
            F.least(F.greatest(width, F.lit(0)), F.lit(_BIGINT_DIGITS + 1)).cast("int"),
            "0",
        )
        return F.concat(F.when(mantissa.startswith("-"), "-0").otherwise("0"), padded)

    return bind_once(
        get_integer_part,
        *[F.substring_index(F.lower(number), "e", side) for side in (1, -1)],
    )


def _is_json_array_of(text: Column, pattern: str) -> Column:
    """Validate the array syntax up front; Spark's JSON parser also accepts nulls, quoted numbers and trailing text."""
    return full_match(
        text,
        rf"{_SPACE}\[{_SPACE}(?:{pattern}{_SPACE}(?:,{_SPACE}{pattern}{_SPACE})*+)?+\]{_SPACE}",
    )
