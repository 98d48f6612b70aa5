"""Raw text lines of address files, split with regard to quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import folder_name
from addrkit.schemas import RAW_FIELDS

# One value with the comma before it: in double quotes, where a quote is doubled, or plain text.
VALUE = r',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
WHOLE_LINE = rf"^(?:{VALUE}){{{len(RAW_FIELDS)}}}\z"


def read_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their values as an array ``fields``, NULL where a line is malformed.

    Takes rows of ``source_path``, ``line_no`` and ``line``; header lines are left out. A value
    that begins with a quote runs to its closing quote and may hold commas and doubled quotes.
    Empty values are NULL. One closing carriage return does not count. A line is malformed if it
    has another number of values than a file has fields, leaves a quote open or goes on after one.
    """
    text = F.concat(F.lit(","), F.regexp_replace("line", "\r\\z", ""))
    values = F.transform(F.regexp_extract_all(text, F.lit(VALUE), 1), lambda v: F.nullif(
        F.when(v.startswith('"'), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"')))
        .otherwise(v), F.lit("")))
    return lines.filter("line_no > 1").select(
        "source_path", "line_no", "line", F.when(text.rlike(WHOLE_LINE), values).alias("fields"))


def raw_rows(read: DataFrame) -> DataFrame:
    """The well-formed lines as raw address rows; the state is the folder of the file."""
    fields = [F.get("fields", i).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return read.filter("fields IS NOT NULL").select(folder_name("source_path").alias("state"), "source_path", *fields)


def malformed_lines(read: DataFrame) -> DataFrame:
    """The lines that give no row, as they came."""
    return read.filter("fields IS NULL").select("source_path", "line_no", "line")
