"""Column names and declared schemas of the address workload."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw fields of an address source file, in file order.
RAW_FIELDS = [
    "LON", "LAT", "NUMBER", "STREET", "UNIT", "CITY",
    "DISTRICT", "REGION", "POSTCODE", "ID", "HASH",
]

# The ten fields kept after cleaning (REGION is dropped).
CLEAN_FIELDS = [f for f in RAW_FIELDS if f != "REGION"]

# Names the raw-line blank profile gives to the eleven field positions.
PROFILE_FIELD_NAMES = [
    "long", "lat", "house_num", "street", "unit", "city",
    "district", "region", "postcode", "some_id", "some_hash",
]

# Raw address rows as stored in the address table.
RAW_COLUMNS = ["state", "source_path"] + RAW_FIELDS

RAW_STRING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

# Positional typed schema of an address CSV file.
RAW_TYPED_SCHEMA = T.StructType([
    T.StructField("LON", T.DoubleType()),
    T.StructField("LAT", T.DoubleType()),
    T.StructField("NUMBER", T.IntegerType()),
    T.StructField("STREET", T.StringType()),
    T.StructField("UNIT", T.IntegerType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("DISTRICT", T.StringType()),
    T.StructField("REGION", T.StringType()),
    T.StructField("POSTCODE", T.StringType()),
    T.StructField("ID", T.IntegerType()),
    T.StructField("HASH", T.StringType()),
])

# Cleaned address rows: ten trimmed string fields, the state and the missing-field score.
CLEAN_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in CLEAN_FIELDS]
    + [T.StructField("State", T.StringType()), T.StructField("null_count", T.IntegerType())]
)

# Renames applied when cleaned rows are typed for geocoding.
TYPED_RENAMES = {
    "NUMBER": "Number", "STREET": "Street", "UNIT": "Unit", "CITY": "City",
    "DISTRICT": "District", "HASH": "Hash",
}

# Column order of the geocoded table, before and after the county code is attached.
ZIP_COLUMNS = [
    "LON", "LAT", "Number", "Street", "Unit", "City", "District",
    "POSTCODE", "ID", "Hash", "State", "null_count", "infer_zip",
]
FINAL_COLUMNS = ZIP_COLUMNS + ["fips"]

FINAL_SCHEMA = T.StructType(
    [T.StructField("LON", T.DoubleType()), T.StructField("LAT", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in
       ["Number", "Street", "Unit", "City", "District", "POSTCODE", "ID", "Hash", "State"]]
    + [T.StructField("null_count", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["infer_zip", "fips"]]
)

# The five additive tax measures.
TAX_MEASURES = [
    "num_returns", "adj_gross_income", "student_loan_interest_deduction",
    "chartiable_contribution_amount", "returns_with_unemployment",
]
TAX_CODES = ["statefips", "state", "zipcode", "agi_stub"]
