"""Monetary sums that support retracting an amount without floating-point drift.

Adding and subtracting doubles accumulates rounding error, and one extreme outlier destroys the
total's cent precision. Each amount is therefore split into separately summed parts: whole cents,
which doubles add exactly, and a remainder, which is zero for ordinary amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

from swipelake.functions.measures import finite_or_null, flag

AMOUNT_PARTS = ("cents", "remainder", "remainders")

_LARGEST_ORDINARY_AMOUNT = 1e9


def split_amount(name: str) -> dict[str, Column]:
    """Split the column into :data:`AMOUNT_PARTS`. Null and non-finite amounts count as 0."""
    amount = coalesce(finite_or_null(name), lit(0.0))
    cents = when(
        F.abs(amount) < _LARGEST_ORDINARY_AMOUNT, rint(amount * 100)
    ).otherwise(0.0)
    remainder = amount - cents / 100
    return dict(zip(AMOUNT_PARTS, (cents, remainder, flag(remainder != 0))))


def amount_from_parts() -> Column:
    """Reconstruct the total amount from the summed :data:`AMOUNT_PARTS` columns."""
    return col("cents") / 100 + when(col("remainders") > 0, col("remainder")).otherwise(
        0.0
    )
