"""Column groups and parsing expressions for user profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.lists import (
    coalesce_empty_array,
    zip_events,
    parse_integers,
    parse_truncated,
)

PLACES_AND_DEVICES = ("province", "city", "model", "make")
CATEGORIES = ("gender", "age", *PLACES_AND_DEVICES)


def parse_tags() -> Column:
    """Parse `tagid` into an array, preserving order and duplicates. Null or malformed input yields an empty array."""
    return coalesce_empty_array(parse_integers(F.col("tagid")))


def parse_times() -> Column:
    """Parse `tagtime` into integer millisecond timestamps. Null or malformed input yields an empty array."""
    return coalesce_empty_array(parse_truncated(F.col("tagtime")))


def events() -> Column:
    """Zip tags with their timestamps, truncating to the shorter array."""
    return zip_events(parse_tags(), parse_times())


def event_times() -> Column:
    """Return the timestamps that have a corresponding tag."""
    return F.slice(parse_times(), 1, F.size(parse_tags()))
