"""A postcode model learned from addresses that state one.

The model is a multi-resolution grid vote: for every state, grid level and cell, the
most common postcode among the training rows in that cell and the cells around it
(a 3 x 3 block; ties to the smaller postcode) and the number of those rows. A point is predicted by the finest level whose
cell holds at least ``min_support`` training rows; the coarsest level is the whole
state, so every point of a state with training data gets a postcode seen in training
for that state. Votes are robust to the stray wrong postcodes raw data carries,
which pull a per-ZIP mean point off but rarely win a cell.

Training rows are counted once, per finest cell and postcode. Coarser cells and the
blocks around a cell are sums of those counts, so no row is copied for them. Prediction is
an equi-join on (state, level, cell). The model is a table, saved as Parquet and reused on
new rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Finest cells per degree, and the width of each level's cells in finest cells; the whole
# state comes after them.
CELLS_PER_DEGREE = 100
WIDTHS = (1, 2, 5, 10, 20, 50, 100, 200, 400)
STATE_LEVEL = len(WIDTHS)
MIN_SUPPORT = 10
# A cell's vote takes in the cells this many steps around it.
REACH = 1


def _finest(degrees: str) -> Column:
    return F.floor(F.col(degrees) * CELLS_PER_DEGREE).cast("long")


def _levels(x: Column, y: Column) -> Column:
    """The cells of every level that hold finest cell (x, y), as rows of level, cx and cy."""
    cells = [F.struct(F.lit(i).alias("level"), F.floor(x / w).alias("cx"), F.floor(y / w).alias("cy"))
             for i, w in enumerate(WIDTHS)]
    whole = F.struct(F.lit(STATE_LEVEL).alias("level"), F.lit(0).cast("long").alias("cx"),
                     F.lit(0).cast("long").alias("cy"))
    return F.inline(F.array(*cells, whole))


def fit_grid_vote(labeled: DataFrame) -> DataFrame:
    """Fit the model on rows with State, LON, LAT and ``label``.

    Model columns: State, level, cx, cy, label (the majority around the cell),
    support (the rows voting there).
    """
    finest = labeled.groupBy("State", "label", _finest("LON").alias("x"), _finest("LAT").alias("y")).count()
    cell = ["State", "level", "cx", "cy"]
    own = (finest.select("State", "label", "count", _levels(F.col("x"), F.col("y")))
           .groupBy(*cell, "label").agg(F.sum("count").alias("n")))
    steps = F.when(F.col("level") < STATE_LEVEL, F.sequence(F.lit(-REACH), F.lit(REACH))).otherwise(
        F.array(F.lit(0)))
    around = (own.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
              .withColumns({"cx": F.col("cx") + F.col("dx"), "cy": F.col("cy") + F.col("dy")}))
    counts = around.groupBy(*cell, "label").agg(F.sum("n").alias("n"))
    # Majority label: largest count, then the smaller label.
    best = F.min(F.struct((-F.col("n")).alias("order"), "label"))
    return counts.groupBy(*cell).agg(best.label.alias("label"), F.sum("n").alias("support"))


def predict_grid_vote(model: DataFrame, points: DataFrame, out: str = "predicted_zip",
                      min_support: int = MIN_SUPPORT) -> DataFrame:
    """Predict for distinct (State, LON, LAT) points; adds ``out``.

    Points of states without training data get NULL. All points of a finest cell get the same
    postcode, so the levels are searched once per cell.
    """
    pts = points.select("State", "LON", "LAT").distinct().withColumns({"x": _finest("LON"), "y": _finest("LAT")})
    keyed = pts.select("State", "x", "y").distinct().select("State", "x", "y", _levels(F.col("x"), F.col("y")))
    hit = keyed.join(model, ["State", "level", "cx", "cy"], "inner").filter(
        (F.col("support") >= min_support) | (F.col("level") == STATE_LEVEL))
    best = hit.groupBy("State", "x", "y").agg(F.min_by("label", "level").alias(out))
    return pts.join(best, ["State", "x", "y"], "left").select("State", "LON", "LAT", out)


def accuracy(predicted: str, label: str = "label") -> F.Column:
    """Share of rows whose prediction equals the label (a missing prediction is wrong)."""
    hit = F.coalesce(F.col(predicted) == F.col(label), F.lit(False)).cast("double")
    return F.avg(hit)
