"""Parsing of numeric fields that the API returns as strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_NUMBER_PARTS_PATTERN = r"\A(-?)([0-9]+)\.?([0-9]*)(?:[eE]\+?(-?[0-9]+))?\z"


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; null for anything else.

    A plain cast would also accept ' 5', '1e3' and 'NaN', which are invalid in this feed.
    """
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def to_plain_decimal(number: Column) -> Column:
    """Format a numeric string as the shortest plain decimal: '8.0' -> '8', '1.5E-3' -> '0.0015'."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS_PATTERN, n) for n in range(1, 5)
    )
    shift = F.coalesce(exponent.try_cast("int"), F.lit(0))
    left_pad = F.repeat(F.lit("0"), 1 - F.length(integer) - shift)
    right_pad = F.repeat(F.lit("0"), shift)
    point_pos = F.greatest(F.length(integer) + shift, F.lit(1)) + 1
    padded = F.overlay(
        F.concat(left_pad, integer, fraction, right_pad), F.lit("."), point_pos, 0
    )
    return F.concat(sign, F.rtrim(F.rtrim(padded, F.lit("0")), F.lit(".")))


def parse_percentage(text: Column) -> Column:
    """Parse a plain decimal between 0 and 100 inclusive; null for anything else."""
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN) & number.between(0, 100), number)


def is_on_sale(discount: Column) -> Column:
    """Check whether the discount is a valid percentage above 0. Never returns null."""
    return F.coalesce(parse_percentage(discount) > 0, F.lit(False))


def price_state(discount: Column) -> Column:
    """Classify a discount as 'sale' (percentage above 0), 'regular' (0) or otherwise 'unknown'."""
    percent = parse_percentage(discount)
    return (
        F.when(percent > 0, "sale").when(percent == 0, "regular").otherwise("unknown")
    )


def validate_owner_range(owners: Column, labels: Iterable[str]) -> Column:
    """Return the owner range if it exactly matches one of the labels, otherwise null."""
    return F.when(owners.isin(list(labels)), owners)


def parse_owner_bounds(label: Column) -> tuple[Column, Column]:
    """Parse the lower and upper bounds from a label such as '20,000 .. 50,000'."""
    digits = F.replace(label, F.lit(","))
    low, high = (
        F.substring_index(digits, " .. ", side).try_cast("long") for side in (1, -1)
    )
    return low, high


def log_size(amount: Column) -> Column:
    """Return ln(1 + amount) for a finite, non-negative amount, otherwise null."""
    return F.when((amount >= 0) & (amount < float("inf")), F.log1p(amount))
