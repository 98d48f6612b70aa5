"""Column expressions used across the jobs.

Every function maps Columns to a Column built from Spark's own SQL functions, so the
expressions stay inside whole-stage code generation and need no Python worker.
"""

from addrkit.functions.codes import normalize_case, pad_code
from addrkit.functions.geo import EARTH_RADIUS_KM, haversine_km
from addrkit.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    add_constant,
    bin_values,
    lenient_long,
    parse_decimal,
    ratio,
    scale_round,
    strict_double,
    strict_int,
)
from addrkit.functions.text import (
    field_at,
    file_name,
    folder_name,
    format_lookup_url,
    md5_unit_interval,
    null_safe_key,
    row_digest,
    source_name,
    split_fields,
    trim_to_null,
    WHITESPACE,
)

__all__ = [
    "EARTH_RADIUS_KM", "DECIMAL_PATTERN", "INTEGER_PATTERN", "WHITESPACE",
    "add_constant", "bin_values", "field_at", "file_name", "folder_name",
    "format_lookup_url", "haversine_km", "lenient_long", "md5_unit_interval",
    "normalize_case", "null_safe_key", "pad_code", "parse_decimal", "ratio",
    "row_digest", "scale_round", "source_name", "split_fields", "strict_double", "strict_int",
    "trim_to_null",
]
