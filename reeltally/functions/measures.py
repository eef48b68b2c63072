"""Decimal arithmetic on monetary amounts that preserves all nine decimal places."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, concat, floor, lit, when

MONEY = "decimal(38,9)"


def total(amount: str, condition: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``condition``. Return 0 if there are no values."""
    values = amount if condition is None else when(condition, col(amount))
    return coalesce(F.sum(values), lit(0))


def difference(left: Column, right: Column) -> Column:
    """Compute ``left - right`` exactly. At full precision Spark drops the ninth decimal place."""
    return _combine_exact(operator.sub, left, right)


def exact_add(left: Column, right: Column) -> Column:
    """Add two amounts without precision loss."""
    return _combine_exact(operator.add, left, right)


def exact_multiply(amount: Column, factor: int) -> Column:
    """Multiply ``amount`` by an integer. The result is exact unless it is close to overflowing."""
    narrowed = amount.try_cast(f"decimal({37 - len(str(abs(factor)))},9)")
    return coalesce(narrowed * factor, (amount * factor).try_cast(MONEY))


def safe_divide(numerator_col: str, denominator_col: str) -> Column:
    """Divide two columns as doubles, returning null unless the denominator is positive."""
    denominator = col(denominator_col)
    return when(
        denominator > 0, col(numerator_col).cast("double") / denominator.cast("double")
    )


def _combine_exact(op: Callable[[Column, Column], Column], *amounts: Column) -> Column:
    """Apply ``op`` at decimal(37,9), falling back to integers scaled by 10**9 on overflow."""
    narrowed = (amount.try_cast("decimal(37,9)") for amount in amounts)
    billionths = op(*map(_to_billionths, amounts)).cast("string")
    return coalesce(op(*narrowed), concat(billionths, lit("E-9")).cast(MONEY))


def _to_billionths(amount: Column) -> Column:
    integer_part = when(amount < 0, ceil(amount)).otherwise(floor(amount))
    return integer_part * 10**9 + (amount % 1 * 10**9).cast("bigint")
