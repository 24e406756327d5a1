"""Rounding and exact aggregation.

Rounded values are compared with thresholds downstream, so the last digit must not depend on the order in
which the cluster sums them.
"""

# Ten integer digits and a scale of 15 leave headroom in Spark's 38-digit precision for summing and rounding.
_EXACT_DECIMAL_TYPE = "DECIMAL(25, 15)"
_EXACT_LIMIT = "1e10"

# Doubles of this magnitude or larger have too few fractional bits to be worth rounding.
_ROUNDING_LIMIT = "1e13"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite. The result is never null."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs(double({value})) < double('inf'), {value}, NULL)"


def percent_change(value: str, base: str) -> str:
    """Return the percentage change from `base` to `value`. The base must be non-zero."""
    return f"((double({value}) - {base}) / {base} * 100)"


def format_decimal(value: str, digits: int = 1) -> str:
    """Format a double, rounding its exact binary value half to even: 0.25 gives 0.2, and 0.15 gives 0.1."""
    return f"format_number({value}, '0.{'0' * digits}')"


def round_half_even(value: str, digits: int = 1) -> str:
    """Round a double to match `format_decimal`. `bround` differs because it uses the shortest decimal representation.

    String formatting is slow, so it is used only when the scaled value is a tie and the rounding direction is ambiguous.
    """
    scaled = f"({value}) * {10**digits}"
    is_unambiguous = f"abs({scaled} - rint({scaled})) < 0.5D"
    return f"(IF({is_unambiguous}, rint({scaled}) / {10**digits}, double({format_decimal(value, digits)})) + 0D)"


def round_half_up(value: str, digits: int = 1) -> str:
    """Round a double, breaking ties toward positive infinity."""
    scale = 10**digits
    return f"IF(abs({value}) < {_ROUNDING_LIMIT}, floor(({value}) * {scale} + 0.5D) / {scale}, {value})"


def exact_sum(value: str) -> str:
    """Aggregate finite doubles into a sum that can be stored and merged without losing precision.

    Values are summed using their decimal representation. Those that overflow the type are summed separately as doubles.
    """
    return f"""named_struct(
        'exact', sum(try_cast({value} AS {_EXACT_DECIMAL_TYPE})),
        'excess', sum(IF(abs({value}) >= {_EXACT_LIMIT}, {value}, NULL)),
        'count', count({value}))"""


EXACT_SUM_TYPE = "struct<exact: decimal(35, 15), excess: double, count: bigint>"


def merge_exact_sums(total: str) -> str:
    """Aggregate several `exact_sum` values into one."""
    return f"CAST(struct(sum({total}.exact), sum({total}.excess), sum({total}.count)) AS {EXACT_SUM_TYPE})"


def exact_mean(total: str) -> str:
    """Compute the mean from an `exact_sum`, or null if its count is zero."""
    return f"try_divide(coalesce(double({total}.exact), 0) + coalesce({total}.excess, 0), {total}.count)"


def exact_mean_half_up(total: str) -> str:
    """Compute the mean from an `exact_sum`, rounded half up to one decimal place using integer arithmetic."""
    dividend = f"floor({total}.exact * 20)"
    remainder = f"pmod({dividend}, {total}.count)"
    quotient = f"(({dividend} - {remainder}) DIV {total}.count)"
    return f"""IF({total}.excess IS NULL,
        shiftright({quotient} + 1, 1) / 10,
        {round_half_up(exact_mean(total))})"""


def square(value: str) -> str:
    """Square an integer, casting to decimal to avoid overflow when summed."""
    return f"CAST(bigint({value}) * {value} AS DECIMAL(20, 0))"


def population_stddev(count: str, total: str, sum_of_squares: str) -> str:
    """Compute the population standard deviation of integers from their exact sums."""
    decimal_total = f"CAST({total} AS DECIMAL(19, 0))"
    variance_numerator = (
        f"double({sum_of_squares} * {count} - {decimal_total} * {decimal_total})"
    )
    return f"sqrt(try_divide({variance_numerator}, double({count}) * {count}))"
