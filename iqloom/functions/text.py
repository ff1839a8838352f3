"""Strict parsing of CSV lines and numbers, and fixed-point formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    concat,
    expr,
    floor,
    format_string,
    from_csv,
    get,
    greatest,
    lit,
    log2,
    ltrim,
    rint,
    substr,
    transform,
    when,
)

from iqloom.functions.numeric import finite_or_default
from iqloom.functions.sql import literal

# Possessive quantifiers prevent backtracking, so matching stays linear on very long lines.
INTEGER = r" *+[+-]?+[0-9]++ *+"
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# The JVM prints only enough digits to round-trip a double, which is too few to format large numbers exactly.
SHORT_FIXED_POINT_LIMIT = 1e9


def csv_field_pattern(content_pattern: str) -> str:
    """Build a regex for an optionally quoted CSV field that is empty or matches `content_pattern`."""
    return f'(?:"(?:{content_pattern})?"|(?:{content_pattern})?)'


def matches(text: str, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Returns null for null input."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return expr(f"{text} RLIKE {anchored}")


def parse_csv_fields(
    line: str, names: Sequence[str], patterns: Sequence[str]
) -> Column:
    """Parse a CSV line into a struct of strings, with empty fields as null.

    Returns null unless every field matches its pattern.
    """
    schema = ", ".join(f"`{name}` string" for name in names)
    return when(
        matches(line, ",".join(patterns)), from_csv(expr(line), schema, {"escape": '"'})
    )


def parse_integer(text: str, type_name: str) -> Column:
    """Parse an ASCII integer. Returns null if it is malformed or out of range for the type."""
    return when(matches(text, INTEGER), expr(f"try_cast(trim({text}) AS {type_name})"))


def parse_decimal(text: str) -> Column:
    """Parse an ASCII decimal with an optional exponent. Returns null if it is malformed or overflows a double."""
    return when(
        matches(text, DECIMAL_PATTERN), finite_or_default(f"try_cast({text} AS double)")
    )


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a finite number to `places` decimal places, rounding its exact binary value half to even."""
    abs_value = F.abs(value)
    integer_part = abs_value - abs_value % 1 if places else rint(abs_value)
    # Rounding the fractional part gives "0.xx", or "1.00" when it carries into the integer part.
    fraction = format_short_fixed_point(abs_value % 1, places) if places else lit("0")
    digits = _format_integer_digits(
        integer_part + fraction.startswith("1").cast("double")
    )
    exact = concat(when(value < 0, "-").otherwise(""), digits, substr(fraction, lit(2)))
    return when(
        abs_value < SHORT_FIXED_POINT_LIMIT, format_short_fixed_point(value, places)
    ).otherwise(exact)


def format_short_fixed_point(value: Column, places: int) -> Column:
    """Format a number below `SHORT_FIXED_POINT_LIMIT`, such as a rate.

    Equivalent to `format_fixed_point` in that range, but builds a much smaller expression.
    """
    text = call_function(
        "format_number", value, lit("0." + "0" * places if places else "0")
    )
    # The JVM can treat half a unit in the last decimal place as an exact tie even when its binary value is larger.
    half = float(f"5e-{places + 1}")
    return (
        when(value == half, f"{half:.{places}f}")
        .when(value == -half, f"{-half:.{places}f}")
        .otherwise(text)
    )


def _format_integer_digits(value: Column) -> Column:
    """Format all digits of a positive integer-valued double by repeatedly doubling its leading bits in base 10**18."""
    base = 10**18

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return limb * 2 % base + when(
                get(limbs, index + 1) >= base // 2, 1
            ).otherwise(0)

        return transform(limbs, double_with_carry)

    shift = greatest(floor(log2(value)) - 56, lit(0)).cast("int")
    initial_limbs = array(*[lit(0)] * 17, (value / F.pow(2, shift)).cast("bigint"))
    limbs = aggregate(array_repeat(lit(0), shift), initial_limbs, double_limbs)
    return ltrim(
        array_join(transform(limbs, lambda limb: format_string("%018d", limb)), ""),
        lit("0"),
    )
