"""Cleaning raw address rows: state tags, duplicates, missing-field scores, filters.

Raw rows carry ``state`` (the lower-case folder their file sits in), ``source_path``
and the eleven string fields ``LON`` to ``HASH``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrkit.functions import (
    DECIMAL_PATTERN,
    file_name,
    folder_name,
    strict_double,
    trim_to_null,
)
from addrkit.schemas import CLEAN_FIELDS, RAW_FIELDS, TYPED_RENAMES, ZIP_COLUMNS


def null_count_expr(cols: Iterable[str | Column]) -> Column:
    """Number of NULL values among ``cols``, as an int."""
    total = F.lit(0)
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        total = total + c.isNull().cast("int")
    return total.cast("int")


def tag_state(df: DataFrame, path_col: str = "source_path", out: str = "State") -> DataFrame:
    """Add the lower-case state taken from the folder the row's file sits in.

    The folder, not the in-file ``REGION``, decides the state.
    """
    return df.withColumn(out, F.lower(folder_name(path_col)))


def source_file_filter(df: DataFrame, path_col: str = "source_path",
                       excluded_prefixes: Sequence[str] = ("city_of", "_", "."),
                       extension: str = ".csv") -> DataFrame:
    """Keep rows from proper source CSV files.

    City extracts overlap county files, names starting with '_' or '.' are partial or
    hidden files, and other extensions (layer descriptions, licences) are not address
    data. The file-name test is case-sensitive.
    """
    name = file_name(path_col)
    keep = name.endswith(extension)
    for p in excluded_prefixes:
        keep = keep & ~name.startswith(p)
    return df.filter(keep)


def filter_states(df: DataFrame, states: Sequence[str] | None, col: str = "state") -> DataFrame:
    """Limit a job to the given two-letter states, compared case-insensitively.

    ``None`` keeps every state; an empty list keeps nothing. When the table is stored
    partitioned by the state column, the filter prunes whole partitions.
    """
    if states is None:
        return df
    wanted = sorted({s.lower() for s in states})
    if not wanted:
        return df.filter(F.lit(False))
    return df.filter(F.lower(F.col(col)).isin(wanted))


def row_null_count(df: DataFrame, fields: Sequence[str] = RAW_FIELDS,
                   out: str = "null_count") -> DataFrame:
    """Add the number of NULL fields in the row. Empty or blank text is not NULL here."""
    return df.withColumn(out, null_count_expr(fields))


def dedupe_rows(df: DataFrame, state_col: str = "state",
                fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Distinct rows per state over the raw fields, across the state's files.

    NULLs compare equal and the comparison is exact on the raw text. The file a row
    came from does not count, so a row repeated in two files of a state is kept once.
    Spark plans this as an aggregation with a map-side partial step, so a row
    repeated many times collapses before the shuffle.
    """
    cols = [state_col] + list(fields)
    return df.select(*cols).dropDuplicates(cols)


def clean_addresses(raw: DataFrame, states: Sequence[str] | None = None,
                    state_col: str = "state") -> DataFrame:
    """Tag, dedupe, drop ``REGION``, trim and score raw address rows.

    Steps, in this order, as one plan:

    1. distinct rows per state over the eleven raw fields (rows that differ only in
       ``REGION`` both survive);
    2. ``REGION`` is dropped;
    3. each kept field is trimmed of surrounding white space, an empty result
       becoming NULL;
    4. ``null_count`` counts the NULL fields among the ten kept fields (0 to 10).

    Output columns: the ten fields, ``State`` (lower case) and ``null_count``.
    """
    df = filter_states(raw, states, state_col)
    df = dedupe_rows(df, state_col)
    trimmed = [trim_to_null(F.col(f)).alias(f) for f in CLEAN_FIELDS]
    df = df.select(*trimmed, F.col(state_col).alias("State"))
    return df.withColumn("null_count", null_count_expr(CLEAN_FIELDS))


def filter_missing_postcode(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose postcode is NULL after trimming: the rows to geocode."""
    return clean.filter(F.col("POSTCODE").isNull())


def filter_has_coordinates(df: DataFrame, lon: str = "LON", lat: str = "LAT") -> DataFrame:
    """Keep rows whose trimmed longitude and latitude are plain decimal numbers.

    There is no range check: ``0`` and out-of-range values are kept. Rows are
    returned unchanged.
    """
    ok_lon = trim_to_null(lon).rlike(DECIMAL_PATTERN)
    ok_lat = trim_to_null(lat).rlike(DECIMAL_PATTERN)
    return df.filter(ok_lon & ok_lat)


def type_addresses(clean: DataFrame) -> DataFrame:
    """Type cleaned rows for geocoding and drop rows without both coordinates.

    ``LON`` and ``LAT`` become doubles (text that is not a plain number gives NULL);
    ``NUMBER``, ``UNIT`` and ``ID`` stay strings so that ``12B`` or ``parcel-7``
    survive. Columns are renamed to the geocoded table's names.
    """
    df = clean.withColumns({"LON": strict_double("LON"), "LAT": strict_double("LAT")})
    df = df.filter(F.col("LON").isNotNull() & F.col("LAT").isNotNull())
    return df.withColumnsRenamed(TYPED_RENAMES)


def typed_points(raw: DataFrame, missing_postcode: bool | None = None,
                 states: Sequence[str] | None = None, state_col: str = "state") -> DataFrame:
    """Distinct (State, LON, LAT) of raw rows, typed exactly as the cleaned rows are.

    Deduplication never removes a coordinate, so these are the points of the cleaned
    and typed table, found from a scan of four columns without the deduplication.
    ``missing_postcode`` keeps only points of rows whose trimmed postcode is missing
    (True) or present (False).
    """
    df = filter_states(raw, states, state_col)
    if missing_postcode is not None:
        miss = trim_to_null("POSTCODE").isNull()
        df = df.filter(miss if missing_postcode else ~miss)
    pts = df.select(F.col(state_col).alias("State"),
                    strict_double(trim_to_null("LON")).alias("LON"),
                    strict_double(trim_to_null("LAT")).alias("LAT"))
    return pts.filter(F.col("LON").isNotNull() & F.col("LAT").isNotNull()).distinct()


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace NULL with '' in string columns only, for CSV export.

    Numeric columns are left as they are. A CSV reader turns the empty fields back
    into NULL, so this is only for files handed to other tools.
    """
    return df.fillna("")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to 'string', 'int', 'long' or 'double'; bad text becomes NULL.

    Integers are taken leniently: decimal text is truncated toward zero
    (``'12.9'`` gives 12) and values over 32 bits survive as ``long``. Doubles accept
    plain decimal numbers only.
    """
    from addrkit.functions import lenient_long
    out = {}
    for name, t in types.items():
        c = F.col(name)
        if t == "string":
            out[name] = c.cast("string")
        elif t in ("int", "long", "bigint"):
            v = lenient_long(c.cast("string"))
            out[name] = v.try_cast("int") if t == "int" else v
        elif t == "double":
            out[name] = strict_double(c.cast("string"))
        else:
            raise ValueError(f"unsupported type {t!r}")
    return df.withColumns(out)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns such as ``REGION``."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, such as the coordinates."""
    return df.select(*cols)


def zip_columns(df: DataFrame) -> DataFrame:
    """Order the columns of a ZIP-inferred table."""
    return df.select(*ZIP_COLUMNS)
