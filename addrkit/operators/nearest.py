"""Nearest ZIP centroid within the same state.

For every address point, the centroid of the same state with the smallest
great-circle distance wins, ties going to the smaller ZIP. There is no distance cap.

Execution. The centroid lookup covers the national ZIP universe (tens of thousands
of rows, independent of the address volume). When its row count is under
``max_broadcast_rows`` it is shipped once to every executor as a broadcast variable
and a scalar Arrow function looks up the points where they already are: no shuffle, no
join and no point-by-centroid pairs in Spark. Only the state and the coordinates travel
to Python, as nulls for rows that need no answer, and a query that does not use the
answer does not run the function at all. Inside a batch, points of a state are compared
with that state's centroids in chunks of a fixed number of pairs: a matrix product of unit vectors ranks centroids by chord length (the same
order as great-circle distance), and the few centroids within rounding distance of
the best one are re-ranked by exact haversine distance with the ZIP as tie-breaker.

Beyond the broadcast bound the same kernel runs in a salted ``cogroup``: points of a
state are split into salts and centroids into chunks, both sized from per-state
counts so that no group grows with the data, each (salt, chunk) group yields one
best candidate per point, and a final ``min`` over the candidates picks the winner.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from addrkit.functions import EARTH_RADIUS_KM

# Ship this module's kernels to executors by value, so they run without the package
# being installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Centroid tables up to this many rows are broadcast; larger ones take the cogroup path.
MAX_BROADCAST_ROWS = 2_000_000
# Pairs of a point and a centroid compared at once (bounds the distance matrix).
PAIR_CHUNK = 1 << 22
# Dot products within this much of the best are re-ranked by exact distance.
DOT_TOLERANCE = 1e-12


def _unit(lon, lat):
    lam, phi = np.radians(lon), np.radians(lat)
    c = np.cos(phi)
    return np.stack([c * np.cos(lam), c * np.sin(lam), np.sin(phi)], axis=1)


def haversine_np(lon1, lat1, lon2, lat2):
    """Great-circle distance in km, NumPy version of ``functions.haversine_km``."""
    phi1, phi2 = np.radians(lat1), np.radians(lat2)
    dphi = np.radians(lat2 - lat1)
    dlmb = np.radians(lon2 - lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(phi1) * np.cos(phi2) * np.sin(dlmb / 2) ** 2
    a = np.minimum(a, 1.0)
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


class StateCentroids:
    """One state's centroids, sorted by ZIP so that index order is ZIP order."""

    __slots__ = ("zips", "lon", "lat", "unit")

    def __init__(self, zips, lon, lat):
        order = np.argsort(np.asarray(zips, dtype=object).astype(str), kind="stable")
        self.zips = np.asarray(zips, dtype=object)[order]
        self.lon = np.asarray(lon, dtype=np.float64)[order]
        self.lat = np.asarray(lat, dtype=np.float64)[order]
        self.unit = _unit(self.lon, self.lat)


def nearest_indices(plon, plat, cents: StateCentroids, exact: bool = True):
    """Index of the nearest centroid for each point, and its distance in km.

    ``exact`` re-ranks near-ties by haversine distance and then by ZIP; without it
    the largest dot product wins, which is at most a fraction of a metre farther than the
    nearest (the rounding of a dot product near 1 limits the resolution).
    """
    n = len(plon)
    idx = np.empty(n, dtype=np.int64)
    if n == 0:
        return idx, np.empty(0)
    P = _unit(plon, plat)
    C = cents.unit
    step = max(1, PAIR_CHUNK // len(C))
    for s in range(0, n, step):
        e = min(s + step, n)
        D = P[s:e] @ C.T
        if not exact:
            idx[s:e] = np.argmax(D, axis=1)
            continue
        best = D.max(axis=1)
        r, c = np.nonzero(D >= (best - DOT_TOLERANCE)[:, None])
        d = haversine_np(plon[s:e][r], plat[s:e][r], cents.lon[c], cents.lat[c])
        order = np.lexsort((c, d, r))
        r, c = r[order], c[order]
        first = np.ones(len(r), dtype=bool)
        first[1:] = r[1:] != r[:-1]
        idx[s + r[first]] = c[first]
    dist = haversine_np(plon, plat, cents.lon[idx], cents.lat[idx])
    return idx, dist


def _group_centroids(pdf: pd.DataFrame) -> dict[str, tuple]:
    """Per state, plain arrays (zips, lon, lat): what travels in the broadcast."""
    out = {}
    for state, g in pdf.groupby("state", sort=False):
        out[state] = (g["zip"].to_numpy(dtype=object), g["lon"].to_numpy(np.float64),
                      g["lat"].to_numpy(np.float64))
    return out


def _solve(state_keys, lon, lat, need, table, exact):
    """ZIPs and distances for the rows flagged in ``need``; others stay empty."""
    n = len(lon)
    zips = np.full(n, None, dtype=object)
    dist = np.full(n, np.nan)
    rows = np.nonzero(need)[0]
    if len(rows) == 0:
        return zips, dist
    codes, uniques = pd.factorize(pd.Series(state_keys[rows], dtype=object))
    for k, state in enumerate(uniques):
        cents = table.get(state)
        if cents is None:
            continue
        sel = rows[codes == k]
        i, d = nearest_indices(lon[sel], lat[sel], cents, exact)
        zips[sel] = cents.zips[i]
        dist[sel] = d
    return zips, dist


def _nearest_function(bc, exact):
    """Scalar function of state, longitude and latitude; null coordinates give nulls."""
    table: dict = {}  # filled once per task

    @F.arrow_udf("zip string, km double")
    def nearest(state: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
        if not table:
            table.update({k: StateCentroids(*v) for k, v in bc.value.items()})
        x, y = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in (lon, lat))
        zips, dist = _solve(state.to_numpy(zero_copy_only=False), x, y, ~(np.isnan(x) | np.isnan(y)),
                            table, exact)
        return pa.StructArray.from_arrays(
            [pa.array(zips, type=pa.string()), pa.array(dist, type=pa.float64(), mask=np.isnan(dist))],
            names=["zip", "km"])

    return nearest


def attach_nearest(df: DataFrame, centroids: DataFrame, state_col: str = "State",
                   lon_col: str = "LON", lat_col: str = "LAT", need: F.Column | None = None,
                   zip_out: str = "nearest_zip", dist_out: str = "nearest_km",
                   exact: bool = True, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add the nearest same-state centroid's ZIP and distance to every row.

    ``centroids`` has columns state (upper case), zip, lon, lat with one row per
    (state, zip), as built by ``lookups.centroid_lookup``. The row's state is
    upper-cased before matching. ``need`` optionally limits the work to some rows;
    the others get NULL. Rows of a state without centroids get NULL. The row count
    and every other column are unchanged.
    """
    spark = df.sparkSession
    key = "__state_key"
    flag = "__need"
    work = df.withColumn(key, F.upper(F.col(state_col)))
    if need is not None:
        work = work.withColumn(flag, F.coalesce(need, F.lit(False)))
    lookup = centroids.select("state", "zip", "lon", "lat")
    # Size check and collection in one job: at most one row past the bound is read.
    pdf = lookup.limit(max_broadcast_rows + 1).toPandas() if max_broadcast_rows > 0 else None
    if pdf is not None and len(pdf) <= max_broadcast_rows:
        bc = spark.sparkContext.broadcast(_group_centroids(pdf))
        wanted = F.col(flag) if need is not None else F.lit(True)
        lon, lat = (F.when(wanted, F.col(c).cast("double")) for c in (lon_col, lat_col))
        found = work.withColumn("__nearest", _nearest_function(bc, exact)(F.col(key), lon, lat))
        out = found.withColumns({zip_out: F.col("__nearest.zip"), dist_out: F.col("__nearest.km")}) \
            .drop("__nearest")
    else:
        out = _attach_by_cogroup(work, lookup, key, lon_col, lat_col,
                                 flag if need is not None else None, zip_out, dist_out, exact)
    return out.drop(key, flag)


# Target rows per side of one cogroup group on the fallback path.
COGROUP_POINTS = 200_000
COGROUP_CENTROIDS = 20_000


def _attach_by_cogroup(work, lookup, key, lon_col, lat_col, need_col, zip_out, dist_out, exact):
    """Fallback for centroid tables too large to broadcast; see the module notes."""
    wanted = F.col(lon_col).isNotNull() & F.col(lat_col).isNotNull()
    if need_col is not None:
        wanted = wanted & F.col(need_col)
    pts = (work.filter(wanted)
           .select(F.col(key).alias("st"), F.col(lon_col).alias("lon"), F.col(lat_col).alias("lat"))
           .distinct())
    # Per-state sizes: one row per state, so this small table is safe to broadcast.
    p_sizes = pts.groupBy("st").agg(F.count("*").alias("np"))
    c_sizes = lookup.groupBy(F.col("state").alias("st")).agg(F.count("*").alias("nc"))
    sizes = p_sizes.join(c_sizes, "st").select(
        "st",
        F.ceil(F.col("np") / COGROUP_POINTS).cast("int").alias("ns"),
        F.ceil(F.col("nc") / COGROUP_CENTROIDS).cast("int").alias("nk"),
    )
    sizes = F.broadcast(sizes)
    p = (pts.join(sizes, "st")
         .withColumn("salt", F.pmod(F.xxhash64("lon", "lat"), F.col("ns")).cast("int"))
         .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("nk") - 1)))
         .select("st", "salt", "chunk", "lon", "lat"))
    c = (lookup.withColumnRenamed("state", "st").join(sizes, "st")
         .withColumn("chunk", F.pmod(F.xxhash64("zip"), F.col("nk")).cast("int"))
         .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("ns") - 1)))
         .select("st", "salt", "chunk", "zip", "lon", "lat"))

    def best_in_group(pp: pd.DataFrame, cc: pd.DataFrame) -> pd.DataFrame:
        if len(pp) == 0 or len(cc) == 0:
            return pd.DataFrame({"st": [], "lon": [], "lat": [], "zip": [], "d": []})
        cents = StateCentroids(cc["zip"].to_numpy(), cc["lon"].to_numpy(), cc["lat"].to_numpy())
        i, d = nearest_indices(pp["lon"].to_numpy(np.float64), pp["lat"].to_numpy(np.float64),
                               cents, exact)
        return pd.DataFrame({"st": pp["st"].to_numpy(), "lon": pp["lon"].to_numpy(),
                             "lat": pp["lat"].to_numpy(), "zip": cents.zips[i], "d": d})

    cand = (p.groupBy("st", "salt", "chunk").cogroup(c.groupBy("st", "salt", "chunk"))
            .applyInPandas(best_in_group, "st string, lon double, lat double, zip string, d double"))
    best = (cand.groupBy("st", "lon", "lat")
            .agg(F.min(F.struct("d", "zip")).alias("b"))
            .select(F.col("st").alias(key), F.col("lon").alias(lon_col), F.col("lat").alias(lat_col),
                    F.col("b.zip").alias(zip_out), F.col("b.d").alias(dist_out)))
    joined = work.join(best, [key, lon_col, lat_col], "left")
    if need_col is not None:
        joined = joined.withColumns({
            zip_out: F.when(F.col(need_col), F.col(zip_out)),
            dist_out: F.when(F.col(need_col), F.col(dist_out)),
        })
    return joined.select(*work.columns, zip_out, dist_out)


def nearest_centroid(points: DataFrame, centroids: DataFrame, exact: bool = True,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Nearest same-state centroid for each distinct point.

    ``points`` has State, LON, LAT (doubles). Output: State, LON, LAT, zip,
    distance_km, one row per distinct point; zip and distance are NULL when the
    state has no centroid. The result does not depend on how the points are
    partitioned.
    """
    out = attach_nearest(points.select("State", "LON", "LAT").distinct(), centroids, zip_out="zip", dist_out="distance_km",
                         exact=exact, max_broadcast_rows=max_broadcast_rows)
    return out.select("State", "LON", "LAT", "zip", "distance_km")


def infer_zip(typed: DataFrame, centroids: DataFrame,
              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``infer_zip``: the postcode when present, else the nearest same-state ZIP.

    Works row by row where the rows already are, so the row count and order of
    columns are kept and ``infer_zip`` is appended.
    """
    need = F.col("POSTCODE").isNull()
    out = attach_nearest(typed, centroids, need=need, zip_out="__nz", dist_out="__nd",
                         max_broadcast_rows=max_broadcast_rows)
    return (out.withColumn("infer_zip", F.coalesce(F.col("POSTCODE"), F.col("__nz")))
            .drop("__nz", "__nd"))
