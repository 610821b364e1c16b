"""Sums, rates and rounding that do not depend on how the rows were partitioned."""


def exact_sum(value: str) -> str:
    """Sum doubles in fixed point, so that ten values of 0.1 total 1 in any order.

    Values are scaled to integer millionths and summed as decimals. Amounts with up to six decimal
    places give an exact total of any size, which is then rounded once. Only the remainder that
    does not fit in 64-bit millionths is summed as doubles, so no value overflows, even infinity.
    """
    millionths = f"IF(abs({value}) < 9e12, rint({value} * 1e6), 0)"
    decimal_sum = f"sum(CAST(bigint({millionths}) AS DECIMAL(19, 0))) * 0.000001BD"
    return f"(double({decimal_sum}) + sum({value} - {millionths} / 1e6))"


def _format_significant_digits(value: str) -> str:
    return f"format_string('%.14e', {value})"


def remove_float_noise(value: str) -> str:
    """Round a double to its 15 reliable significant digits, so that equal amounts compare equal."""
    return f"try_cast({_format_significant_digits(value)} AS DOUBLE)"


def round_half_up(value: str, scale: int = 4) -> str:
    """Round a double half away from zero to ``decimal(10, scale)``; null on overflow.

    Floating-point noise is removed first, so a tie computed as 0.12344999999999999 still rounds up.
    """
    return f"try_cast({_format_significant_digits(value)} AS DECIMAL(10, {scale}))"


def rounded_ratio(numerator: str, denominator: str, scale: int = 4) -> str:
    """Divide integers and round half away from zero to ``decimal(10, scale)``.

    The result is null if the denominator is 0 or the quotient overflows.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(19, 0)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"try_cast({quotient} AS DECIMAL(10, {scale}))"


def rounded_share(condition: str) -> str:
    """Return the fraction of a group's rows that match, to four places. Null counts as false."""
    return rounded_ratio(f"count_if({condition})", "count(*)")


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a number to a range, so that an outlier cannot dominate a fit. Nulls are preserved."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {low}D), {high}D))"
