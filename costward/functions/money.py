"""Exact sums and means of dollar amounts.

Summing doubles makes the total depend on row order, and casting each row to a decimal costs many
times more than the rest of the aggregation. Instead, amounts are split into integer components
(billions, dollars, cents and trillionths of a dollar) that are summed separately. Decimals are
used only once per group, and for the rare amounts with fractional cents.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from costward.functions.numbers import as_column

_BILLION = 10**9
_PICOS_PER_CENT = 10**10
_PARTS = ("count", "billions", "dollars", "cents", "picos")


@dataclass(frozen=True)
class MoneySum:
    """Aggregates over finite amounts. Nulls are ignored, and a group with no amounts yields null.

    Rounding is applied once, to cents, with ties away from zero. A total of 10^24 dollars or more
    overflows the decimal type and falls back to a double, so corrupt amounts remain visible.
    """

    count: Column
    billions: Column
    dollars: Column
    cents: Column
    picos: Column

    @classmethod
    def of(cls, amount: Column | str) -> "MoneySum":
        return cls(F.count(amount), *map(F.sum, _split_amount(as_column(amount))))

    @classmethod
    def of_subtotals(
        cls, column_name: str, window: WindowSpec | None = None
    ) -> "MoneySum":
        """Sum a column of :meth:`subtotal` structs over the group or a ``window``."""
        sums = [F.sum(F.col(column_name)[part]) for part in _PARTS]
        return cls(*(total.over(window) if window else total for total in sums))

    def subtotal(self) -> Column:
        """Return the partial sum as a struct that can be re-aggregated without losing precision."""
        return F.struct(*(getattr(self, part).alias(part) for part in _PARTS))

    def without(self, amount: Column) -> "MoneySum":
        """Return the leave-one-out aggregate, removing ``amount`` from the sum and count."""
        deltas = zip(_PARTS, (1, *_split_amount(amount)))
        return MoneySum(*(getattr(self, part) - delta for part, delta in deltas))

    def total(self) -> Column:
        return self._as_double(self._exact())

    def mean(self) -> Column:
        count = F.nullif(self.count, F.lit(0))
        return self._as_double(self._exact() / count, count)

    def rounded_total(self) -> Column:
        return self._as_double(F.round(self._exact(), 2))

    def rounded_mean(self) -> Column:
        count = F.nullif(self.count, F.lit(0))
        total = self._exact()
        # Truncate the quotient toward zero: double rounding could push it across a half cent.
        truncated_total = total - total % (count * Decimal("0.001"))
        return self._as_double(F.round(truncated_total / count, 2), count)

    def _exact(self) -> Column:
        whole_dollars = (
            self.billions.try_cast("decimal(15,0)") * _BILLION + self.dollars
        )
        picos = self.cents.cast("decimal(15,0)") * _PICOS_PER_CENT + self.picos
        fraction = picos.cast("decimal(25,0)") * Decimal("0.000000000001")
        return whole_dollars.cast("decimal(25,0)") + fraction.cast("decimal(25,12)")

    def _as_double(self, exact: Column, divisor: Column | int = 1) -> Column:
        return F.coalesce(exact.cast("double"), self.billions / divisor * _BILLION)


def format_currency(amount: Column | str) -> Column:
    """Format ``amount`` like ``$1,234.56`` or ``$-5.00``, rounding half to even."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def _split_amount(amount: Column) -> tuple[Column, Column, Column, Column]:
    """Split ``amount`` into billions, dollars, cents and picodollars.

    The billions component stays a double, which holds whole numbers exactly and cannot overflow.
    """
    billions = F.rint(amount / _BILLION)
    remainder = F.when(F.abs(billions) >= 2**53, 0.0).otherwise(
        amount - billions * _BILLION
    )
    dollars = remainder.cast("bigint")
    cents = F.rint((remainder - dollars) * 100).cast("bigint")
    has_fractional_cents = (F.rint(amount * 100) / 100 != amount) & (
        remainder != dollars
    )
    fraction = amount.cast("decimal(28,12)") - (billions * _BILLION + dollars).cast(
        "bigint"
    )
    picos = (fraction.cast("decimal(13,12)") * 10**12).cast(
        "bigint"
    ) - cents * _PICOS_PER_CENT
    return billions, dollars, cents, F.when(has_fractional_cents, picos).otherwise(0)
