"""Exact arithmetic on floating-point amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def to_cents(amount: Column) -> Column:
    """Round to cents, with ties away from zero. Infinite and out-of-range amounts become null."""
    return amount.try_cast(MONEY_TYPE)


def widen_float(number: Column) -> Column:
    """Cast a float to double via its shortest decimal representation, so 3.35 stays 3.35, not 3.3499999046.

    The JVM prints small floats in their shortest form, but adds extra digits to large ones. For those,
    use the lowest precision that round-trips to the same float.
    """
    exact = number.cast("double")
    candidates = [
        F.format_string(f"%.{precision}e", exact) for precision in (5, 6, 7, 8)
    ]
    shortest = F.coalesce(
        *(F.when(text.try_cast("float") == number, text) for text in candidates)
    )
    return (
        F.when(F.abs(exact) < 2**25, number.cast("string"))
        .otherwise(shortest)
        .cast("double")
    )


def plain_digits(number: Column) -> Column:
    """Format a floating-point number as its shortest non-scientific string, e.g. ``12500000`` for ``1.25E7``."""
    text = number.cast("string")
    # No double has a significant digit beyond 340 decimal places.
    fixed_point = F.regexp_replace(
        F.format_string("%.340f", text.cast("double")), r"\.?0++\z", ""
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def money_ratio_sql(amount: str, count: str) -> str:
    """Build SQL that divides a float ``amount`` by an int ``count``, rounding to cents with ties away from zero.

    A floating-point quotient can round incorrectly near a half cent, so this uses integer division on half
    cents. Amounts too large for that are exact multiples of 2**30 and are divided as decimals.
    The result is null for a zero count. Returns a SQL string so it can be used in view definitions.
    """
    half_cents = f"floor(abs(double({amount})) * 200)"
    divisor = f"abs(bigint({count}))"
    sign = f"int(sign({amount}) * sign({count}))"
    decimal_amount = f"try_cast(try_cast({amount} / {2**30} AS BIGINT) * {2**30}BD AS DECIMAL(28, 0))"
    return (
        f"CASE WHEN {count} = 0 THEN NULL WHEN abs({amount}) < 1e16 "
        f"THEN CAST({sign} * (({half_cents} + {divisor}) DIV (2 * {divisor})) * 0.01 AS {MONEY_TYPE}) "
        f"ELSE try_cast({decimal_amount} / {count} AS {MONEY_TYPE}) END"
    )
