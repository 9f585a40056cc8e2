"""PII masking and re-identification risk analysis for the silver table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    right,
    translate,
    when,
)

from swipelake.functions.hashing import hmac_sha256
from swipelake.functions.measures import sum_or_zero
from swipelake.operators.features import with_bands
from swipelake.schema import TIME

# Sets of cardholder attributes an attacker may know. The masked export contains the first two.
QUASI_IDENTIFIERS = (
    ("state", "age_group"),
    ("state", "age_group", "card_last4"),
    ("zip", "customer_age"),
    ("zip", "dob"),
)


def _last_four_digits() -> Column:
    return right(col("cc_num").cast("string"), lit(4))


def mask(silver: DataFrame, secret: str) -> DataFrame:
    """Tokenize the card number and generalize birth date and address into coarse bands.

    The token is a keyed hash: it links a card's rows across exports with the same ``secret``
    and cannot be brute-forced without it. Output columns are allowlisted, so a column added
    upstream cannot leak.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    card_number = col("cc_num").cast("string")
    # Map digits to letters so a token can neither contain a card number nor be mistaken for one.
    token = translate(hmac_sha256(card_number, secret), "0123456789", "ghijklmnop")
    return with_bands(silver).select(
        "trans_id",
        token.alias("card_token"),
        _last_four_digits().alias("card_last4"),
        TIME,
        "merchant",
        "category",
        "amt",
        "state",
        "age_group",
        "distance_bucket",
        "is_fraud",
    )


def find_inactive_cards(historical: DataFrame, recent: DataFrame) -> DataFrame:
    """Return each distinct ``cc_num`` that appears in ``historical`` but not in ``recent``."""
    known_cards, active_cards = (
        df.select("cc_num").dropna().distinct() for df in (historical, recent)
    )
    return known_cards.join(active_cards, "cc_num", "left_anti")


def reidentification_risk(
    silver: DataFrame,
    knowledge: Sequence[Sequence[str]] = QUASI_IDENTIFIERS,
    safe_crowd: int = 5,
) -> DataFrame:
    """Compute k-anonymity metrics for each set of quasi-identifiers in ``knowledge``.

    A *profile* is a card with one combination of values, so an address change gives it several.
    ``crowd`` is the equivalence class size: the number of cards sharing those values.
    ``guess_success`` is the probability that a random pick from a profile's class is its card.
    """
    column_names = sorted({name for columns in knowledge for name in columns})
    cardholders = (
        with_bands(silver.filter(col("cc_num").isNotNull()))
        .withColumn("card_last4", _last_four_digits())
        .select("cc_num", *(col(name).cast("string") for name in column_names))
        .distinct()
    )
    combinations = {",".join(columns): array(*columns) for columns in knowledge}
    class_size = col("crowd")
    return (
        cardholders.withColumns(combinations)
        .unpivot("cc_num", list(combinations), "known_columns", "values")
        .filter(array_compact("values") == col("values"))
        .groupBy("known_columns", "values")
        .agg(count_distinct("cc_num").alias("crowd"))
        .groupBy("known_columns")
        .agg(
            F.sum(class_size).alias("profiles"),
            F.min(class_size).alias("smallest_crowd"),
            count_if(class_size == 1).alias("unique_profiles"),
            sum_or_zero(when(class_size < safe_crowd, class_size)).alias(
                "exposed_profiles"
            ),
            (count("*") / F.sum(class_size)).alias("guess_success"),
        )
    )
