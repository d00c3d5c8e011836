"""Bringing constants and intermediate values into one column expression."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """An array constant. It enters the plan as one text, where `lit` would add an expression per element."""
    return F.parse_json(F.lit(json.dumps(list(values)))).cast(f"array<{element_type}>")


def bind_once(body: Callable[..., Column], *values: Column) -> Column:
    """`body(*values)`, with each value computed once per row.

    An expression that appears inside an array function's lambda is otherwise computed again for every element,
    which turns a linear pass over a long text or list into a quadratic one.
    """
    names = [f"value_{position}" for position in range(len(values))]
    packed = F.struct(*[value.alias(name) for value, name in zip(values, names)])
    return F.transform(
        F.array(packed), lambda bound: body(*[bound[name] for name in names])
    )[0]
