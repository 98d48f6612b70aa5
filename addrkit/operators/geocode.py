"""County codes for geocoded addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import pad_code
from addrkit.schemas import FINAL_COLUMNS

# Lookups up to this many rows are joined by broadcast; larger ones by a shuffle join.
MAX_BROADCAST_LOOKUP_ROWS = 5_000_000


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Join a dimension table, broadcasting it only when its row count is within bound.

    Beyond the bound the join is left to a shuffle join, where adaptive execution
    still splits a skewed key's partition.
    """
    n = lookup.count()
    side = F.broadcast(lookup) if n <= max_broadcast_rows else lookup
    return df.join(side, on, how)


def match_counties(zipped: DataFrame, counties: DataFrame,
                   max_broadcast_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Attach the county code of each row's ZIP from the national crosswalk.

    The key is ``infer_zip`` padded to five characters (NULL for impossible lengths,
    so ZIP+4 values stay unmatched). The row's own state is not compared. The lookup
    has one row per ZIP, so the row count is unchanged; unmatched rows get NULL.
    """
    lk = counties.select(F.col("zip").alias("__zip5"), "fips")
    keyed = zipped.withColumn("__zip5", pad_code("infer_zip"))
    out = join_lookup(keyed, lk, "__zip5", "left", max_broadcast_rows)
    return out.select(*FINAL_COLUMNS)
