"""Operations on dense vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.binding import bind_once
from foldsmith.functions.labels import share


def zeros(dim: int, element_type: str = "double") -> Column:
    """Return a zero vector of length `dim`."""
    return F.array_repeat(F.lit(0).cast(element_type), dim)


def total(vector: Column) -> Column:
    """Sum the elements in order; null if any element is null."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def mean(vector: Column) -> Column:
    """Return the mean of the elements; null if the vector is empty or any element is null."""
    return F.try_divide(total(vector), F.size(vector))


def sum_of_squares(vector: Column) -> Column:
    """Sum the squared elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(sum_of_squares(vector))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two vectors; 0 if either is all zeros."""

    def compute_cosine(left: Column, right: Column) -> Column:
        return share(
            total(F.zip_with(left, right, lambda a, b: a * b)), norm(left) * norm(right)
        )

    return bind_once(
        compute_cosine, left.cast("array<double>"), right.cast("array<double>")
    )


def expand_vector(col_name: str, dim: int, prefix: str | None = None) -> list[Column]:
    """Expand an array into one column per element, named `<prefix>_0` onwards. The prefix defaults to `col_name`."""
    return [
        F.expr(f"`{col_name}`[{i}] AS `{prefix or col_name}_{i}`") for i in range(dim)
    ]
