"""Numeric expressions that safely handle null, NaN, infinite and very large values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from iqloom.functions.sql import literal


def is_finite(*values: str) -> Column:
    """Check that no value is null, NaN or infinite. Uses plain comparisons to allow Parquet predicate pushdown."""
    predicates = (
        f"{value} IS NOT NULL AND {value} > double('-inf') AND {value} < double('inf')"
        for value in values
    )
    return expr(" AND ".join(predicates))


def is_not_finite(*values: str) -> Column:
    """Check whether any value is null, NaN or infinite.

    Parquet statistics exclude NaN, so pushing down a negated `is_finite` would skip row groups that contain NaN.
    """
    return expr(
        " OR ".join(
            f"{value} IS NULL OR isnan({value}) OR abs({value}) = double('inf')"
            for value in values
        )
    )


def finite_or_default(value: str, default: float | None = None) -> Column:
    """Return the value if it is finite, otherwise `default`."""
    return expr(f"if(abs({value}) < double('inf'), {value}, {literal(default)})")


def floor_div(value: str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Avoids casting to double, so large values stay exact."""
    return expr(f"(({value}) - pmod({value}, {divisor})) div {divisor}")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def snr_band(snr_db: str, width: int = 5, min_db: int = -5, max_db: int = 40) -> Column:
    """Return the lower bound of the bin containing a finite SNR. Out-of-range values are clamped to the outer bins."""
    return expr(
        f"int(floor(least(greatest({snr_db}, {min_db}), {max_db}) / {width}) * {width})"
    )
