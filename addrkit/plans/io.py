"""Jobs that write tables as CSV and read them back, as later jobs do.

Both write under a fresh path in the shared folder (``spark.checkpoint.dir``) and
return the folder read back with its declared schema, so the round trip itself is
what the result shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from addrkit.operators import summaries as S
from addrkit.plans.addresses import clean_addresses
from addrkit.plans.reports import geography_summaries
from addrkit.schemas import CLEAN_SCHEMA
from addrkit.session import new_output_path
from addrkit.sources.csv import (
    csv_sink as write_csv,
    csv_sink_partitioned as write_csv_by_state,
    read_csv_table,
    read_partitioned_csv,
)

STATE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("State", T.StringType()),
    T.StructField("mean_null_count", T.DoubleType()),
    T.StructField("num_addresses", T.LongType()),
])


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-state summary written as CSV with a header and read back."""
    rows = S.summary_state_rows(geography_summaries(spark, data_dir))
    path = new_output_path(spark, "state-summary-csv")
    write_csv(rows, path)
    return read_csv_table(spark, path, STATE_SUMMARY_SCHEMA)


def csv_sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned addresses written as CSV, one folder per state, and read back."""
    clean = clean_addresses(spark, data_dir)
    path = new_output_path(spark, "clean-addresses-csv")
    write_csv_by_state(clean, path)
    # The state comes back from the folder names, so it is last in the file schema.
    fields = [f for f in CLEAN_SCHEMA.fields if f.name != "State"]
    schema = T.StructType(fields + [T.StructField("State", T.StringType())])
    back = read_partitioned_csv(spark, path, schema)
    return back.select(*CLEAN_SCHEMA.fieldNames())
