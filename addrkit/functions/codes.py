"""ZIP and county code normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_code(c: Column | str, width: int = 5, min_length: int = 3) -> Column:
    """Left-pad a code with zeros to ``width`` characters.

    Codes lose their leading zeros when a file passes through a numeric type, so
    ``501`` and ``2134`` stand for ``00501`` and ``02134``. Only lengths from
    ``min_length`` to ``width`` can be such codes; any other length (``0``, ``12``,
    ZIP+4, empty) gives NULL, as does NULL. Digits are not checked. A bare ``lpad``
    would truncate longer values, which is why the length is tested first.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)
    return F.when((n >= min_length) & (n <= width), F.lpad(c, width, "0"))


def normalize_case(c: Column | str, case: str = "upper") -> Column:
    """Upper-case codes for lookups and maps, or lower-case them for paths."""
    c = F.col(c) if isinstance(c, str) else c
    if case == "upper":
        return F.upper(c)
    if case == "lower":
        return F.lower(c)
    raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")
