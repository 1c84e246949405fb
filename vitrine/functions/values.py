"""Value rules: typed parsing, range checks, domains and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored as double.  Sums are accumulated as fixed-point decimals so
# that they do not depend on the order in which partitions are combined, then
# turned back into double.
MONEY_DECIMAL = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as an exact decimal (NaN becomes NULL)."""
    c = _col(c)
    return F.when(~F.isnan(c), c).cast(MONEY_DECIMAL)


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of a double amount; NULL when no value is present."""
    return F.sum(money(c)).cast("double")


def money_avg(c: Column | str) -> Column:
    """Mean of a double amount, as the exact sum over the count of values."""
    return F.try_divide(money_sum(c), F.count(money(c)).cast("double"))


def parse_timestamp(c: Column | str, name: str | None = None) -> Column:
    """Read text as a zoneless timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` and up to six
    fraction digits.  NULL, empty or blank text gives NULL; anything else that
    does not parse raises, because silently dropping it would hide bad input.
    """
    c = _col(c)
    text = F.trim(c)
    cast = text.try_cast("timestamp_ntz")
    label = name or "timestamp"
    return (
        F.when(c.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz"))
        .when(cast.isNotNull(), cast)
        .otherwise(F.raise_error(F.concat(F.lit(f"cannot read {label} as a timestamp: "), c))
                   .cast("timestamp_ntz"))
    )


def strict_cast(c: Column | str, dtype: str, name: str | None = None) -> Column:
    """Cast that keeps NULL as NULL and raises on a value that cannot be cast.

    Doubles cast to integers must be whole, so 2.5 raises instead of
    becoming 2; NaN in a double column becomes NULL.
    """
    c = _col(c)
    label = name or "value"
    cast = c.try_cast(dtype)
    bad = c.isNotNull() & cast.isNull()
    if dtype in ("bigint", "int", "long", "integer"):
        bad = bad | (c.isNotNull() & (cast.cast("double") != c.try_cast("double")))
    out = F.when(bad, F.raise_error(F.concat(F.lit(f"cannot cast {label} to {dtype}: "),
                                             c.cast("string"))).cast(dtype)).otherwise(cast)
    if dtype == "double":
        out = F.nanvl(out, F.lit(None).cast("double"))
    return out


def null_unless_positive(c: Column | str) -> Column:
    """Keep values > 0; NULL, NaN, zero and negatives become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c > 0), c)


def null_unless_non_negative(c: Column | str) -> Column:
    """Keep values >= 0; NULL, NaN and negatives become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c >= 0), c)


def null_if_future(c: Column | str, as_of: str) -> Column:
    """A time after ``as_of`` becomes NULL; the row stays."""
    c = _col(c)
    return F.when(c <= F.lit(as_of).cast("timestamp_ntz"), c)


def in_domain_or(c: Column | str, values: list[str], other: str) -> Column:
    """Keep a value of the allow-list; anything else, NULL included, becomes ``other``."""
    c = _col(c)
    return F.when(c.isin(values), c).otherwise(F.lit(other))
