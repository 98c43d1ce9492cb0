"""Extended-precision arithmetic for comparing sums and products of amounts without rounding.

The product of two amounts has up to 58 integer digits and 18 decimal places, which exceeds every Spark numeric type.
Each value is therefore stored as separate integer and fractional parts, both ``decimal(38,0)``.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    pmod,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from wattledger.functions import ColumnLike, as_column
from wattledger.functions.decimals import AMOUNT_TYPE

_INTEGER_TYPE = "decimal(38,0)"
_DECIMAL_PLACES = 18
_BILLION, _ONE = 10**9, 10**_DECIMAL_PLACES


@dataclass(frozen=True)
class Unrounded:
    """An exact value equal to ``whole + fraction / 10^18``. The parts may differ in sign, and no carry is applied.

    ``fraction`` is null only if an input is null. ``whole`` is also null when it overflows at 10^38, far outside the
    range of an amount; ``rough`` is a double approximation kept to display such values. There is enough precision to
    add one product and up to six amounts, then multiply the sum by a 64-bit count.
    """

    whole: Column
    fraction: Column
    rough: Column

    @staticmethod
    def of(amount: ColumnLike) -> "Unrounded":
        """Create an extended-precision value from an amount."""
        units, billionths = _split(amount)
        return Unrounded(
            units,
            (billionths * _BILLION).cast(_INTEGER_TYPE),
            as_column(amount).cast("double"),
        )

    @staticmethod
    def product(amount: ColumnLike, other: ColumnLike) -> "Unrounded":
        """Return the exact product of two amounts."""
        (units, billionths), (other_units, other_billionths) = _split(amount), _split(
            other
        )
        whole = try_multiply(units, other_units)
        fraction = (billionths * other_billionths).cast(_INTEGER_TYPE)
        for cross_term in (units * other_billionths, other_units * billionths):
            whole = try_add(whole, _floor_div_pow10(cross_term, 9))
            fraction += pmod(cross_term, lit(_BILLION)).cast("long") * _BILLION
        return Unrounded(
            whole, fraction, as_column(amount).cast("double") * as_column(other)
        )

    def __add__(self, other: "Unrounded") -> "Unrounded":
        return Unrounded(
            try_add(self.whole, other.whole),
            self.fraction + other.fraction,
            self.rough + other.rough,
        )

    def __sub__(self, other: "Unrounded") -> "Unrounded":
        whole = try_subtract(self.whole, other.whole)
        return Unrounded(
            whole, self.fraction - other.fraction, self.rough - other.rough
        )

    def times(self, count: ColumnLike) -> "Unrounded":
        """Multiply this value by an integer."""
        count = as_column(count).cast("decimal(19,0)")
        whole = when(count == 0, 0).otherwise(try_multiply(self.whole, count))
        return Unrounded(whole, self.fraction * count, self.rough * count)

    def is_off(self, amount: ColumnLike, tolerance: Decimal) -> Column:
        """Return whether an amount differs from this value by more than ``tolerance``, or null if either is null.

        A difference that overflows when its parts are combined always exceeds the tolerance, because the fraction
        cannot offset an integer part that large.
        """
        diff = Unrounded.of(amount) - self
        within_tolerance = diff._joined().between(
            -int(tolerance * _ONE), int(tolerance * _ONE)
        )
        return coalesce(~within_tolerance, when(diff.rough.isNotNull(), True))

    def as_double(self) -> Column:
        """Convert to the nearest double for display."""
        scientific_str = concat(
            self._joined().cast("string"), lit(f"E-{_DECIMAL_PLACES}")
        )
        integer_part = try_add(
            self.whole, _floor_div_pow10(self.fraction, _DECIMAL_PLACES)
        )
        return coalesce(
            scientific_str.cast("double"), integer_part.cast("double"), self.rough
        )

    def _joined(self) -> Column:
        return try_add(try_multiply(self.whole, lit(_ONE)), self.fraction)


def _split(amount: ColumnLike) -> tuple[Column, Column]:
    """Split an amount into its floor and the non-negative remainder in billionths."""
    amount = as_column(amount).cast(AMOUNT_TYPE)
    return floor(amount).cast(_INTEGER_TYPE), (pmod(amount, lit(1)) * _BILLION).cast(
        "long"
    )


def _floor_div_pow10(number: Column, exponent: int) -> Column:
    """Floor-divide an integer by ``10**exponent``. Spark's built-in ``div`` is limited to 64-bit results."""
    return ((number - pmod(number, lit(10**exponent))) / lit(10**exponent)).cast(
        _INTEGER_TYPE
    )
