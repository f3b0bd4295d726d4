"""Means and percentages rounded with exact arithmetic, so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

_INTEGER_DECIMAL_TYPE = "decimal(30,0)"


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero to two decimal places.

    Returns null if the denominator is zero.
    """
    dividend = numerator.cast(_INTEGER_DECIMAL_TYPE)
    divisor = when(denominator != 0, denominator.cast(_INTEGER_DECIMAL_TYPE))
    hundredths = call_function("div", F.abs(dividend) * 200 + divisor, divisor * 2)
    return when(dividend < 0, -hundredths).otherwise(hundredths) / 100.0


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total)


def to_tenths(rating: Column) -> Column:
    """Scale a rating with one decimal place to an integer number of tenths."""
    return (rating * 10).cast("bigint")


def mean_rating(rating: Column, weight: Column) -> Column:
    """Aggregate non-null ratings into a weighted mean, rounded to two decimal places."""
    total_weight = F.sum(when(rating.isNotNull(), weight))
    return rounded_ratio(F.sum(to_tenths(rating) * weight), total_weight * 10)
