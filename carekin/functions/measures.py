"""Patient similarity measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

MINIMUM = "Minimum"
COSINE = "Cosine"
JACCARD = "Jaccard"
RANDOM_WALK = "RandomWalk"
SET_MEASURES = (MINIMUM, COSINE, JACCARD)
MEASURES = (*SET_MEASURES, RANDOM_WALK)

# a and b are the sizes of the two feature sets, and i is the size of their intersection.
_SCORE_FORMULAS = {
    MINIMUM: "({i}) / least({a}, {b})",
    COSINE: "({i}) / sqrt(double({a}) * ({b}))",
    JACCARD: "({i}) / (({a}) + ({b}) - ({i}))",
}
_EXACT_ORDER_FORMULAS = {
    **_SCORE_FORMULAS,
    COSINE: "double({i}) * ({i}) / (double({a}) * ({b}))",
}


def validate_measures(
    measures: Sequence[str], allowed: Sequence[str] = MEASURES
) -> None:
    if not measures or len(set(measures)) < len(measures):
        raise ValueError("name at least one measure, and each only once")
    for measure in measures:
        if measure not in allowed:
            raise ValueError(
                f"unknown measure {measure!r}; choose from {', '.join(allowed)}"
            )


def score_formula(measure: str, shared: str, size: str, other_size: str) -> str:
    return _SCORE_FORMULAS[measure].format(i=shared, a=size, b=other_size)


def set_score(measure: str, shared: str, size: str, other_size: str) -> Column:
    return expr(score_formula(measure, shared, size, other_size))


def set_order(measure: str, shared: str, size: str, other_size: str) -> Column:
    """Return a sort key that orders like the score and preserves ties exactly.

    A single division of integers preserves ties. A square root doesn't, so the cosine is squared.
    """
    return expr(_EXACT_ORDER_FORMULAS[measure].format(i=shared, a=size, b=other_size))


def round_to_nine_digits(value: str) -> Column:
    """Round a positive value to nine significant digits to remove summation-order noise."""
    scale = f"pow(10, least(8 - floor(log10({value})), 300))"
    return expr(f"rint(({value}) * {scale}) / {scale}")


def resolve_measure(column: str) -> Column:
    """Return the set measure that exactly matches the requested name, else the random walk."""
    return when(col(column).isin(*SET_MEASURES), col(column)).otherwise(RANDOM_WALK)
