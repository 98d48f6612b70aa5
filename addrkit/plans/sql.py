"""Reference SQL, in DuckDB's dialect, for checking the jobs against a second engine.

The statements read the stored tables registered as views under their own names
(``addresses``, ``zip_centroids``, ...). Shared steps are common table expressions
that each job's reference query starts from. They state what a job returns, by
brute force where that is simplest (the nearest centroid is a join of every point
with every centroid of its state), and are meant for small test tables only.
"""

from __future__ import annotations

# Characters removed when trimming: space, tab, newline, carriage return, form feed, vertical tab.
WS_CHARS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
# A plain decimal number, the rule every job uses to accept coordinates.
DECIMAL_RE = r"'-?[0-9]+(\.[0-9]+)?'"


def pad(c: str) -> str:
    """Five-character code, NULL for impossible lengths."""
    return f"(CASE WHEN length({c}) BETWEEN 3 AND 5 THEN lpad({c}, 5, '0') END)"


def trim_null(c: str) -> str:
    """Trimmed text, NULL when empty."""
    return f"nullif(trim({c}, {WS_CHARS}), '')"


def dec(c: str) -> str:
    """Text as a double when it is a plain decimal number."""
    return f"(CASE WHEN regexp_full_match({c}, {DECIMAL_RE}) THEN CAST({c} AS DOUBLE) END)"


def hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    ac = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({ac}), sqrt(1 - {ac})))"


RAW = "LON, LAT, NUMBER, STREET, UNIT, CITY, DISTRICT, REGION, POSTCODE, ID, HASH"
KEPT = ["LON", "LAT", "NUMBER", "STREET", "UNIT", "CITY", "DISTRICT", "POSTCODE", "ID", "HASH"]

# Cleaned rows: distinct per state on raw values, REGION dropped, trimmed, scored.
CLEAN_CTE = (
    f"dedup AS (SELECT DISTINCT state, {RAW} FROM addresses),\n"
    "trimmed AS (SELECT " + ", ".join(f"{trim_null(c)} AS {c}" for c in KEPT)
    + ", state AS State FROM dedup),\n"
    "clean AS (SELECT *, CAST(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in KEPT)
    + " AS INTEGER) AS null_count FROM trimmed)"
)

# Cleaned rows typed for geocoding: coordinates as doubles, rows lacking either dropped.
TYPED_CTE = CLEAN_CTE + ",\n" + (
    f"typed AS (SELECT {dec('LON')} AS LON, {dec('LAT')} AS LAT, NUMBER AS Number, "
    "STREET AS Street, UNIT AS Unit, CITY AS City, DISTRICT AS District, POSTCODE, ID, "
    "HASH AS Hash, State, null_count FROM clean "
    f"WHERE {dec('LON')} IS NOT NULL AND {dec('LAT')} IS NOT NULL)"
)

# The centroid lookup: one usable point per (state, zip), later records winning.
CENTROIDS_CTE = (
    f"cz AS (SELECT {pad('zipcode')} AS zip, upper(state) AS state, long AS lon, lat, "
    "record_number FROM zip_centroids),\n"
    "cc AS (SELECT zip, state, lon, lat, min(record_number) AS seq FROM cz "
    "WHERE zip IS NOT NULL GROUP BY zip, state, lon, lat),\n"
    "ck AS (SELECT state, zip, lon, lat FROM cc "
    "QUALIFY row_number() OVER (PARTITION BY state, zip ORDER BY seq DESC) = 1),\n"
    "centroids AS (SELECT * FROM ck WHERE lon IS NOT NULL AND lat IS NOT NULL "
    "AND NOT isnan(lon) AND NOT isnan(lat))"
)

# The county lookup: one county per padded ZIP nationwide, later lines winning.
COUNTIES_CTE = (
    f"kz AS (SELECT {pad('zip')} AS zip, state, {pad('stcountyfp')} AS fips, line_no "
    "FROM zip_county),\n"
    "kc AS (SELECT zip, state, fips, min(line_no) AS seq FROM kz WHERE zip IS NOT NULL "
    "GROUP BY zip, state, fips),\n"
    "counties AS (SELECT zip, fips FROM kc "
    "QUALIFY row_number() OVER (PARTITION BY zip ORDER BY seq DESC) = 1)"
)


def nearest_cte(points: str, name: str = "nearest") -> str:
    """Brute-force nearest same-state centroid for the rows of CTE ``points``."""
    return (
        f"{name} AS (SELECT p.State, p.LON, p.LAT, c.zip, "
        f"{hav('p.LON', 'p.LAT', 'c.lon', 'c.lat')} AS distance_km "
        f"FROM {points} p LEFT JOIN centroids c ON c.state = upper(p.State) "
        "QUALIFY row_number() OVER (PARTITION BY p.State, p.LON, p.LAT "
        "ORDER BY distance_km NULLS LAST, c.zip) = 1)"
    )


# Everything up to the final fourteen-column table.
FINAL_CTE = ",\n".join([
    TYPED_CTE, CENTROIDS_CTE, COUNTIES_CTE,
    "pts AS (SELECT DISTINCT State, LON, LAT FROM typed WHERE POSTCODE IS NULL)",
    nearest_cte("pts"),
    "zipped AS (SELECT t.*, coalesce(t.POSTCODE, n.zip) AS infer_zip FROM typed t "
    "LEFT JOIN nearest n ON t.POSTCODE IS NULL AND n.State = t.State "
    "AND n.LON = t.LON AND n.LAT = t.LAT)",
    "final AS (SELECT z.LON, z.LAT, z.Number, z.Street, z.Unit, z.City, z.District, "
    "z.POSTCODE, z.ID, z.Hash, z.State, z.null_count, z.infer_zip, k.fips FROM zipped z "
    f"LEFT JOIN counties k ON k.zip = {pad('z.infer_zip')})",
])


def with_(cte: str, select: str) -> str:
    """A full statement from a CTE list and a final SELECT."""
    return f"WITH {cte}\n{select}"
