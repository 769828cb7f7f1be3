"""Monetary arithmetic and number formatting."""

from __future__ import annotations

_SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def to_money(amount: str) -> str:
    """Round an amount half up to cents; return 0 if null or too large (see `overflow_amount`).

    The result is a decimal, so sums are deterministic regardless of task completion order.
    """
    return f"coalesce(try_cast({amount} AS decimal(27, 2)), 0)"


def overflow_amount(amount: str) -> str:
    """Return the amount if it overflows `to_money`, else 0. Cents are negligible at that size."""
    return f"if(abs({amount}) >= 1e25D, {amount}, 0D)"


def sum_money_parts(decimal_part: str, overflow_part: str) -> str:
    """Sum the `to_money` and `overflow_amount` parts; return 0 for empty input."""
    return f"coalesce(cast(sum({decimal_part}) AS double) + sum({overflow_part}), 0D)"


def sum_money(amount: str) -> str:
    """Sum amounts of any magnitude, rounding each half up to cents."""
    return sum_money_parts(to_money(amount), overflow_amount(amount))


def plain_decimal(number: str) -> str:
    """Format a double to at most six decimal places, with no exponent or trailing decimal zeros."""
    fixed_point = f"cast(try_cast({number} AS decimal(38, 6)) AS string)"
    formatted = f"coalesce({fixed_point}, format_string('%.6f', {number}))"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {formatted}))"


def readable_size(size: str) -> str:
    """Format a byte count in the largest unit with a value of at least 1, such as ``1.50 MiB``."""
    format_exprs = [
        f"format_string('%.2f {unit}', {size} / {1024**power})"
        for power, unit in enumerate(_SIZE_UNITS)
    ]
    cases = " ".join(
        f"WHEN {size} < {1024 ** (power + 1)} THEN {expr}"
        for power, expr in enumerate(format_exprs[:-1])
    )
    return f"CASE {cases} ELSE {format_exprs[-1]} END"
