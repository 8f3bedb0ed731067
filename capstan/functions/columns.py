"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capstan.config import WEEKDAY_INDICATORS


def floor_at_zero(x: Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def indicator(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def weekday_indicators(weekday: Column) -> list[Column]:
    """``is_mon, is_sat, is_sun, is_thu, is_tue, is_wed``; Friday is the base level."""
    return one_hot(weekday, WEEKDAY_INDICATORS, [f"is_{w.lower()}" for w in WEEKDAY_INDICATORS])


def one_hot(col: Column, vocabulary: list[str], names: list[str] | None = None,
            drop_first: bool = False) -> list[Column]:
    """Indicator columns, one per vocabulary level; NULL or unknown values give all zeros.

    ``names`` are the output names (by default ``<level>``); ``drop_first``
    leaves out the first level, which becomes the base of the others.
    """
    names = names or list(vocabulary)
    pairs = list(zip(vocabulary, names))[1 if drop_first else 0:]
    return [indicator(col == F.lit(level)).alias(name) for level, name in pairs]


def loose_spelling(text: Column) -> Column:
    """The text without trailing spaces and with A-Z in lower case; everything else stays."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.rtrim(text), upper, upper.lower())
