"""Strict number parsing and exact monetary arithmetic, with no floating-point precision loss."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    expr,
    greatest,
    length,
    lit,
    rpad,
    split_part,
    translate,
    when,
)

from spokehouse.schemas import NUMERIC, RATE

RATE_DIGITS = 10
RATE_DECIMALS = 13


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a bigint; else null."""
    return when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def parse_decimal(
    text: Column, decimal_type: str, marks: str = ".", signed: bool = True
) -> Column:
    """Parse ASCII digits as a decimal, accepting any of ``marks`` as the decimal separator.

    Extra decimal places are rounded half away from zero. Malformed input and values that overflow
    the type return null. If ``marks`` is empty, only integers are accepted.
    """
    sign_pattern = "-?" if signed else ""
    fraction_pattern = f"(?:[{re.escape(marks)}][0-9]+)?" if marks else ""
    normalized = (
        text if marks in ("", ".") else translate(text, marks, "." * len(marks))
    )
    return when(
        text.rlike(rf"^{sign_pattern}[0-9]+{fraction_pattern}\z"),
        normalized.try_cast(decimal_type),
    )


def unit_rate(quote: Column, amount: Column) -> Column:
    """Compute the per-unit rate from a decimal-comma quote string and a lot size string.

    The quotient is rounded once, half to even, to 10 significant digits and at most 13 decimals.
    Spark's decimal division would cause double rounding, so this uses integer division with a
    guard digit and a sticky digit that flags a nonzero remainder. Returns null for malformed
    input, a zero lot size, or a rate of 1000 or more.
    """
    scale = RATE_DECIMALS + 1
    integer_part, fraction = (split_part(quote, lit(","), lit(part)) for part in (1, 2))
    dividend = concat(integer_part, rpad(fraction, scale, "0")).try_cast(
        "decimal(38,0)"
    )
    lot_size = parse_decimal(amount, "decimal(38,0)", marks="", signed=False)
    has_remainder = (dividend % lot_size != 0) | fraction.rlike(
        f"^[0-9]{{{scale}}}0*[1-9]"
    )
    quotient = call_function("div", dividend, lot_size) * 10 + has_remainder.cast("int")
    rounded = round_significant(quotient, RATE_DIGITS, drop_at_least=2)
    rate = (rounded * expr(f"1E-{scale + 1}BD")).try_cast(RATE)
    fits_64_bits = dividend.cast("double") < lot_size.cast("double") * 5e17
    return when(quote.rlike(r"^[0-9]+(?:,[0-9]+)?\z") & fits_64_bits, rate)


def round_significant(value: Column, digits: int, drop_at_least: int = 0) -> Column:
    """Round a non-negative bigint, half to even, to ``digits`` significant digits."""
    dropped_digits = greatest(length(value.cast("string")) - digits, lit(drop_at_least))
    unit = F.pow(lit(10), dropped_digits).cast("bigint").cast("decimal(18,0)")
    return (bround(value.cast("decimal(19,0)") / unit) * unit).cast("decimal(20,0)")


def convert_currency(price: Column, rate: Column) -> Column:
    """Multiply a price by a rate exactly, then round once to whole units, half away from zero.

    The direct product needs 48 digits and Spark would round it to 38 first. Typical prices are
    downcast so the product fits; larger ones are split into integer and fractional parts.
    """
    narrow_result = F.round(price.try_cast("decimal(21,14)") * rate)
    fraction = (price % 1).cast("decimal(14,14)")
    partial_product = (price - fraction).cast("decimal(17,0)") * rate
    carry = (partial_product % 1).cast("decimal(13,13)")
    wide_result = (partial_product - carry).cast("decimal(21,0)") + F.round(
        carry + fraction * rate
    )
    return coalesce(narrow_result, wide_result).cast(NUMERIC)


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract two decimal(38,9) values without losing the ninth decimal to Spark's carry digit."""
    narrow_result = left.try_cast("decimal(37,9)") - right.try_cast("decimal(37,9)")
    return coalesce(narrow_result, (left - right).try_cast(NUMERIC))


def interpolate(
    start: Column, end: Column, step: Column, steps: Column, decimals: int
) -> Column:
    """Linearly interpolate from ``start`` to ``end`` at ``step / steps``, as a decimal(38,9).

    The result is rounded half away from zero. Values of up to twelve integer digits are downcast
    first, so the division retains enough scale to avoid double-rounding errors.
    """
    start_weight, end_weight, total_weight = (
        n.cast("decimal(7,0)") for n in (steps - step, step, steps)
    )
    narrow_start, narrow_end = (
        value.try_cast("decimal(21,9)") for value in (start, end)
    )
    narrow_result = (
        narrow_start * start_weight + narrow_end * end_weight
    ) / total_weight
    wide_result = start + (end - start) * end_weight / total_weight
    return coalesce(
        *(
            F.round(value, decimals).cast(NUMERIC)
            for value in (narrow_result, wide_result)
        )
    )
