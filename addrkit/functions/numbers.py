"""Lenient number parsing, ratios, rounding and map classes.

Spark runs with ANSI mode on, where a plain cast of bad text raises. These helpers
test the text first, so bad values become NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional leading minus, digits, optional fraction. ``\z`` is
# the very end of the text (``$`` would also match before a final line break).
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional leading minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-118.5`` or ``0``."""
    return _col(c).rlike(DECIMAL_PATTERN)


def strict_double(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_int(c: Column | str, type_name: str = "int") -> Column:
    """The text as an integer when it is a plain integer within range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def lenient_long(c: Column | str) -> Column:
    """Decimal text to a 64-bit integer, truncated toward zero.

    ``'12.9'`` gives 12, ``'-150'`` gives -150, ``'3000000000'`` survives; any other
    text (``'n/a'``, empty, NULL, out of range) gives NULL.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(DECIMAL_PATTERN), whole.try_cast("bigint"))


def ratio(num, den, scale: float = 1.0) -> Column:
    """``num * scale / den`` as a double; NULL for a zero or NULL denominator."""
    num, den = _col(num), _col(den)
    scaled = num.cast("double") * F.lit(float(scale)) if scale != 1 else num.cast("double")
    return F.try_divide(scaled, den.cast("double"))


def scale_round(c: Column | str, divisor: float = 1.0, digits: int | None = None) -> Column:
    """Divide by ``divisor`` and round half to even to ``digits`` places (None: unrounded)."""
    v = _col(c).cast("double") / F.lit(float(divisor))
    return v if digits is None else F.bround(v, digits)


def bin_values(c: Column | str, endpoints: Sequence[float]) -> Column:
    """Map class of a value: the number of endpoints strictly below it.

    Classes therefore include their upper endpoint; NULL stays NULL.
    """
    c = _col(c)
    total = F.lit(0)
    for e in endpoints:
        total = total + (c > F.lit(float(e))).cast("int")
    return F.when(c.isNotNull(), total.cast("int"))


def add_constant(c: Column | str, n: float = 1.0) -> Column:
    """Add a constant to a numeric text column; bad text gives NULL."""
    return strict_double(c) + F.lit(float(n))
