"""String helpers: trimming, raw-line splitting, paths and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def split_fields(line: Column | str) -> Column:
    """Split a raw line at every comma, ignoring quotes and keeping trailing empty fields.

    ``'a,,'`` gives ``['a', '', '']`` and ``''`` gives ``['']``.
    """
    return F.split(_col(line), ",", -1)


def field_at(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), index)


def file_name(path: Column | str) -> Column:
    """The text of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder_name(path: Column | str) -> Column:
    """The path segment just before the file name (the state folder)."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def source_name(path: Column | str) -> Column:
    """File name up to its first dot; the whole file name if it has none."""
    return F.substring_index(file_name(path), ".", 1)


def md5_unit_interval(*parts: Column | str) -> Column:
    """Seeded uniform draw in [0, 1) from md5 of the parts joined with ':'.

    The first eight hex digits of the digest, read as an unsigned integer, are
    divided by 2^32. The result depends only on the row's values, so it is the same
    for any partitioning and in any engine that has md5.
    """
    text = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def null_safe_key(*cols: Column | str) -> Column:
    """64-bit hash of several columns that tells NULL apart from any value.

    Spark's hash functions skip NULL inputs, so (NULL, 'a') and ('a', NULL) would
    collide; a bit mask of which inputs are NULL is hashed along with them.
    """
    cs = [_col(c) for c in cols]
    mask = F.lit(0)
    for i, c in enumerate(cs):
        mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(mask, *cs)


def row_digest(*cols: Column | str) -> Column:
    """SHA-256 of several text columns as 32 bytes, the same only for rows equal in all of them.

    Each value is preceded by its length, and NULL is written as ``-``, so neither NULLs nor
    values that run into each other are confused.
    """
    parts = [F.coalesce(F.concat(F.length(_col(c)).cast("string"), F.lit(":"), _col(c)), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def format_lookup_url(template: str, lat: Column | str, lon: Column | str) -> Column:
    """Fill a lookup-service URL template with latitude then longitude, per row.

    Builds the text only; nothing is sent.
    """
    return F.format_string(template, _col(lat), _col(lon))
