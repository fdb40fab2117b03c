"""Nearest same-class neighbours by unscaled Euclidean distance.

Exact search without comparing all pairs, in two levels. Each class is cut into
compact cells by a k-d tree from a bounded sample. A task takes one cell and
cuts its rows into leaves of about a hundred, so the work per row stays the same
however large the class is. The k-th nearest distance inside the cell bounds the
true one; rows near an edge are also sent to every other cell whose bounding
box lies within that bound. The result is exact whatever the data. Rows with equal
features travel as one point with its smallest keys. Only the upper tree
and one bounding box per cell reach the driver and the tasks.

The approximate search looks into fewer cells and leaves: only those within a
share of that bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pyspark import cloudpickle

from loanscope.operators import kdtree
from loanscope.operators.kdtree import MAX_SAMPLE, KDTree
from loanscope.session import ensure_checkpoint_dir

# The cell search runs inside Python workers; ship the tree code with the
# tasks so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(kdtree)

# Points per leaf inside a cell, at least; and per cell, as long as every cell can
# have LEAST_SAMPLE points of the sample, which keeps the cells' sizes even.
LEAF_ROWS = 48
CELL_ROWS = 4096
LEAST_SAMPLE = 32


def _upper_trees(points: DataFrame, label: str, cols: list[str], cell_rows: int, seed: int) -> dict[int, KDTree]:
    """One tree per class from at most about MAX_SAMPLE of its points."""
    trees = {}
    for c, n in points.groupBy(label).count().collect():
        fraction = min(1.0, MAX_SAMPLE / n)
        sample = points.where(F.col(label) == c)
        if fraction < 1.0:
            sample = sample.sample(fraction=fraction, seed=seed)
        own = sample.select(*cols).toPandas().to_numpy(dtype=np.float64)
        trees[c] = KDTree(own, max(LEAST_SAMPLE if fraction < 1 else 1, int(cell_rows * fraction)))
    return trees


def _by_class(labels: pd.Series):
    """Each class with the positions of its rows."""
    values = labels.to_numpy()
    return [(int(c), np.flatnonzero(values == c)) for c in np.unique(values)]


def exact_neighbours(df: DataFrame, key: str, label: str, cols: list[str], k: int = 5,
                     leaf_rows: int = LEAF_ROWS, cell_rows: int = CELL_ROWS, seed: int = 7,
                     reach: float = 1.0) -> DataFrame:
    """row_key, rank (1..k), neighbour_key, distance for every row of ``df``.

    Neighbours are other rows of the same ``label``; ties go to the smaller
    neighbour key. Each class needs more than ``k`` rows. A ``reach`` below 1
    shrinks the distance within which cells and leaves are searched and makes
    the result approximate. A table without rows gives none.
    """
    rows = df.select(F.col(key).cast("long").alias("__key"), F.col(label).cast("int").alias("__label"),
                     *[F.col(c).cast("double").alias(c) for c in cols])
    counts = {r[0]: r[1] for r in rows.groupBy("__label").count().collect()}
    too_small = {c: n for c, n in counts.items() if n <= k}
    if too_small:
        raise ValueError(f"classes need more than {k} rows for {k} neighbours: {too_small}")
    if not counts:
        return df.sparkSession.createDataFrame([], "row_key long, rank int, neighbour_key long, distance double")
    count, leaf_rows = k + 1, max(leaf_rows, k + 1)

    # One row per distinct point: its k + 1 smallest keys hold all that any row's k
    # neighbours can need of it. The limit applies before the shuffle.
    ensure_checkpoint_dir(rows.sparkSession)
    copies = Window.partitionBy("__label", *cols).orderBy("__key")
    points = (rows.withColumn("__i", F.row_number().over(copies)).where(F.col("__i") <= count)
              .groupBy("__label", *cols).agg(F.sort_array(F.collect_list("__key")).alias("__keys"))
              .withColumn("__point", F.col("__keys")[0])).checkpoint()
    trees = _upper_trees(points, "__label", cols, cell_rows, seed)

    @pandas_udf("long")
    def cell_of(labels: pd.Series, *features: pd.Series) -> pd.Series:
        x, out = np.column_stack([f.to_numpy(dtype=np.float64) for f in features]), np.empty(len(labels), np.int64)
        for c, own in _by_class(labels):
            out[own] = trees[c].route(x[own])
        return pd.Series(out)

    routed = points.withColumn("__cell", cell_of("__label", *cols)).checkpoint()
    boxes = routed.groupBy("__label", "__cell").agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                                                    *[F.max(c).alias(f"hi_{c}") for c in cols]).collect()
    for c, tree in trees.items():
        lo, hi = np.full((tree.n_leaves, len(cols)), np.inf), np.full((tree.n_leaves, len(cols)), -np.inf)
        for box in boxes:
            if box["__label"] == c:
                lo[box["__cell"]], hi[box["__cell"]] = [box[f"lo_{x}"] for x in cols], [box[f"hi_{x}"] for x in cols]
        tree.set_leaf_boxes(lo, hi)

    def features(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[c].to_numpy() for c in cols])

    def lists(who: np.ndarray, values: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(who, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))

    def keys_of(table: pa.Table) -> list[np.ndarray]:
        return [np.array(k, np.int64) for k in table["__keys"].to_pylist()]

    def search_own(table: pa.Table) -> pa.Table:
        """Each point's nearest rows in its cell, its distance bound, and the other cells within it."""
        cell = kdtree.Cell(features(table), leaf_rows)
        radius = np.empty(len(table))
        radius[cell.order] = cell.bounds(count)
        x = features(table)
        who, away, found = kdtree.nearest_keys(cell, keys_of(table), x, radius, count, reach)
        full = np.bincount(who, minlength=len(x)) == count
        last = np.searchsorted(who, np.arange(len(x)), side="right") - 1
        radius = np.where(full, np.minimum(away[np.maximum(last, 0)], radius), radius)
        row, other = trees[table["__label"][0].as_py()].ball_leaves(x, reach * radius)
        order = np.argsort(row, kind="stable")
        row, other = row[order], other[order]
        away_from_home = other != table["__cell"][0].as_py()
        row, other = row[away_from_home], other[away_from_home]
        return pa.table({"__point": table["__point"], "__label": table["__label"], **{c: table[c] for c in cols},
                         "__radius": radius, "found": lists(who, found, len(x), pa.int64()),
                         "away": lists(who, away, len(x), pa.float64()), "others": lists(row, other, len(x), pa.int64())})

    def search_other(table: pa.Table, asking: pa.Table) -> pa.Table:
        """What points of other cells find in this one."""
        if not len(table) or not len(asking):
            return pa.table({"__point": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "away": pa.array([], pa.float64())})
        who, away, found = kdtree.nearest_keys(kdtree.Cell(features(table), leaf_rows), keys_of(table), features(asking),
                                               asking["__radius"].to_numpy(), count, reach)
        return pa.table({"__point": asking["__point"].to_numpy()[who], "found": found, "away": away})

    typed = ", ".join(f"`{c}` double" for c in cols)
    own = routed.groupBy("__label", "__cell").applyInArrow(
        search_own, f"__point long, __label int, {typed}, __radius double, found array<long>, away array<double>, others array<long>"
    ).checkpoint()
    asking = own.where(F.size("others") > 0).select("__point", "__label", *cols, "__radius", F.explode("others").alias("__cell"))
    elsewhere = routed.groupBy("__label", "__cell").cogroup(asking.groupBy("__label", "__cell")).applyInArrow(
        search_other, "__point long, found long, away double")
    pairs = own.select("__point", F.explode(F.arrays_zip("found", "away")).alias("p")).select("__point", "p.found", "p.away")
    order = Window.partitionBy("__point").orderBy("away", "found")
    near = (pairs.unionByName(elsewhere).withColumn("i", F.row_number().over(order)).where(F.col("i") <= count)
            .groupBy("__point").agg(F.sort_array(F.collect_list(F.struct("away", "found"))).alias("near")))

    # Every row takes its point's list without itself.
    listed = rows.join(points.select("__label", *cols, "__point"), ["__label", *cols]).join(near, "__point")
    others = F.slice(F.filter("near", lambda n: n["found"] != F.col("__key")), 1, k)
    return listed.select(F.col("__key").alias("row_key"), F.posexplode(others).alias("p", "n")).select(
        "row_key", (F.col("p") + 1).cast("int").alias("rank"), F.col("n.found").alias("neighbour_key"), F.col("n.away").alias("distance"))


def approx_neighbours(df: DataFrame, key: str, label: str, cols: list[str], k: int = 5,
                      reach: float = 0.7) -> DataFrame:
    """k near same-class rows per row, from its own leaf and the closest other leaves and cells.

    As the exact search, but only those within ``reach`` times a row's distance
    bound are searched. Every pair returned is real with its true distance.
    """
    return exact_neighbours(df, key, label, cols, k, reach=reach)
