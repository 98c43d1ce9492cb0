"""Exact nine-place arithmetic over the whole range of ``decimal(38,9)``, rounding half away from zero.

Spark gives up decimal places when a result type would exceed 38 digits: two ``decimal(38,9)`` values add to eight
places and multiply to six. So ordinary operands are narrowed just enough that the result type is ``decimal(38,9)``.
Those too large for that are taken in thousandths, of which six places are the nine of the amount. Either way Spark
rounds once, at the ninth place, and both ways give the same result.

A result of 10^29 or more fits no amount, and raises. The ``try_`` functions give null instead, for callers that go on
to mark the row with ``overflowed``.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnull,
    lit,
    raise_error,
    try_add,
    try_divide,
    try_subtract,
    try_sum,
    when,
)

from wattledger.functions import ColumnLike, as_column
from wattledger.functions.text import parse_padded

AMOUNT_TYPE = "decimal(38,9)"
CENT = Decimal("0.01")
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d++"

_OPERAND_TYPE = "decimal(37,9)"
_INTEGER_TYPE = "decimal(38,0)"


def zero() -> Column:
    """Return a zero literal of the amount type."""
    return expr(f"CAST(0 AS {AMOUNT_TYPE})")


def zero_if_null(value: ColumnLike) -> Column:
    """Coalesce a null amount to 0."""
    return coalesce(value, zero())


def total(value: ColumnLike, where: ColumnLike | None = None) -> Column:
    """Aggregate function: sum the amounts, optionally filtered by ``where``, returning 0 if there are none."""
    if where is not None:
        value = when(as_column(where), as_column(value))
    return zero_if_null(F.sum(value))


def to_amount(number: ColumnLike) -> Column:
    """Cast a number to the amount type, rounding to scale 9. NaN, infinite and out-of-range values return null."""
    return as_column(number).try_cast(AMOUNT_TYPE)


def parse_amount(text: ColumnLike) -> Column:
    """Parse a number in plain or scientific notation. Decimal commas, currency symbols and words return null."""
    return parse_padded(text, f"({NUMBER_PATTERN})", AMOUNT_TYPE)


def from_cents(cents: ColumnLike) -> Column:
    """Convert integer cents to currency units without precision loss."""
    return (as_column(cents).cast("decimal(19,0)") * lit(CENT)).cast(AMOUNT_TYPE)


def add(*terms: ColumnLike) -> Column:
    """Add amounts without precision loss."""
    return _reduce_amounts(try_add, terms)


def subtract(*terms: ColumnLike) -> Column:
    """Subtract the remaining amounts from the first without precision loss."""
    return _reduce_amounts(try_subtract, terms)


def multiply(amount: ColumnLike, factor: ColumnLike) -> Column:
    """Multiply an amount by a rate, ratio or count, rounding to scale 9."""
    return coalesce(try_multiply(amount, factor), _raise_on_overflow(amount, factor))


def try_multiply(amount: ColumnLike, factor: ColumnLike) -> Column:
    """Like ``multiply``, but return null on overflow."""
    amount = as_column(amount)
    factor = as_column(factor)
    fast_path = amount.try_cast("decimal(25,9)") * factor.try_cast("decimal(21,9)")
    return coalesce(
        fast_path,
        _from_thousandths(
            F.try_multiply(_to_thousandths(amount), factor.cast(AMOUNT_TYPE))
        ),
    )


def ratio(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide two amounts, rounding to scale 9. Return null if the divisor is zero."""
    return coalesce(
        try_ratio(numerator, divisor),
        _raise_on_overflow(numerator, null_if_zero(divisor)),
    )


def try_ratio(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Like ``ratio``, but also return null on overflow."""
    numerator = as_column(numerator)
    divisor = as_column(divisor).cast(AMOUNT_TYPE)
    fast_path = try_divide(numerator.try_cast("decimal(29,9)"), divisor)
    return coalesce(
        fast_path, _from_thousandths(try_divide(_to_thousandths(numerator), divisor))
    )


def try_sum_amounts(value: ColumnLike) -> Column:
    """Aggregate function: sum the amounts, treating nulls as 0 so that a null result indicates overflow."""
    return try_sum(zero_if_null(value))


def null_if_zero(value: ColumnLike) -> Column:
    """Replace 0 with null."""
    return when(as_column(value) != 0, as_column(value))


def overflowed(result: ColumnLike, *operands: ColumnLike) -> Column:
    """Return whether a ``try_`` function overflowed, i.e. its result is null but all operands are non-null."""
    return reduce(
        and_, [as_column(operand).isNotNull() for operand in operands], isnull(result)
    )


def billionths(amount: ColumnLike) -> Column:
    """Scale an amount by 10^9 to an integer, so that it can be multiplied without rounding."""
    amount = as_column(amount)
    fast_path = (amount.try_cast("decimal(27,9)") * lit(Decimal(10**9))).cast(
        _INTEGER_TYPE
    )
    return coalesce(
        fast_path, concat(amount.cast("string"), lit("E9")).cast(_INTEGER_TYPE)
    )


def float_ratio(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Return the unrounded ratio as a double, or null if the divisor is zero.

    Both operands are scaled to integers first, so that 7 / 5.6 equals the band boundary 1.25 with no floating-point
    error. Adding 0.0 normalizes negative zero.
    """
    return (
        try_divide(
            billionths(numerator).cast("double"), billionths(divisor).cast("double")
        )
        + 0.0
    )


def truncate_to_units(amount: ColumnLike) -> Column:
    """Truncate an amount toward zero to whole units."""
    return as_column(amount).cast("bigint").cast(AMOUNT_TYPE)


def strict_least(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the smaller value, or null if either is null. Spark's ``least`` ignores nulls instead."""
    left, right = as_column(left), as_column(right)
    return when(left <= right, left).when(left > right, right)


def exceeds_tolerance(
    left: ColumnLike, right: ColumnLike, tolerance: Decimal = CENT
) -> Column:
    """Return whether two amounts differ by more than ``tolerance``, or null if either is null."""
    return F.abs(subtract(left, right)) > lit(tolerance)


def _reduce_amounts(
    op: Callable[[Column, Column], Column], terms: Sequence[ColumnLike]
) -> Column:
    terms = [as_column(term) for term in terms]
    fast_path = reduce(
        lambda left, right: op(
            left.try_cast(_OPERAND_TYPE), right.try_cast(_OPERAND_TYPE)
        ),
        terms,
    )
    return coalesce(
        fast_path,
        _from_thousandths(reduce(op, map(_to_thousandths, terms))),
        _raise_on_overflow(*terms),
    )


def _to_thousandths(amount: Column) -> Column:
    return amount.cast(AMOUNT_TYPE) * 1000


def _from_thousandths(value: Column) -> Column:
    """Divide by 1000 by parsing an exponent suffix, since decimal arithmetic at precision 38 would lose scale."""
    return concat(value.cast("string"), lit("E-3")).cast(AMOUNT_TYPE)


def _raise_on_overflow(*operands: ColumnLike) -> Column:
    return when(
        overflowed(lit(None), *operands),
        raise_error(f"A result does not fit {AMOUNT_TYPE}"),
    )
