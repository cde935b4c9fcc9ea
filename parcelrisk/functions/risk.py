"""Risk bands and output rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelrisk.columns import HIGH_RISK_FROM, MEDIUM_RISK_FROM


def risk_level(probability: Column) -> Column:
    """'high' from 0.61, 'medium' from 0.31, else 'low', on the unrounded probability."""
    return (
        F.when(probability >= HIGH_RISK_FROM, F.lit("high"))
        .when(probability >= MEDIUM_RISK_FROM, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round to ``places`` decimals; exact halves of the shortest decimal form go to the even digit.

    The double is first turned into its shortest decimal text, then rounded as a
    decimal, so 2.675 (stored as 2.67499...) rounds to 2.68 on its written form.
    """
    as_decimal = value.cast("string").try_cast("decimal(38,18)")
    return F.bround(as_decimal, places).cast("double")
