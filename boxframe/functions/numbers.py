"""Ratios, percentages and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    lit,
    try_divide,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_percentage(count: Column, total: Column, decimals: int) -> Column:
    """Return `count` as a percentage of `total`, rounded half to even.

    Rounding uses integer arithmetic because doubles cannot distinguish an exact tie from a near tie.
    """
    scaled = count * (100 * 10**decimals)
    quotient = call_function("div", scaled, total)
    twice_remainder = scaled % total * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("bigint")) / 10**decimals


def format_count_with_percentage(count: Column, total: Column) -> Column:
    """Format a count and its percentage as a chart label, e.g. '12 (3.50%)'."""
    return format_string("%d (%.2f%%)", count, rounded_percentage(count, total, 2))


def precision_recall_f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> list[Column]:
    """Compute `precision`, `recall` and `f1` columns from true positive, false positive and false negative counts."""
    tp_count = col(tp)
    precision = safe_divide(tp_count, tp_count + col(fp))
    recall = safe_divide(tp_count, tp_count + col(fn))
    f1 = safe_divide(2 * precision * recall, precision + recall)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]
