"""The five-tree random forest: fit, predict, save and load.

The forest is grown fully (depth capped at MLlib's maximum of 30), with
Gini impurity, bootstrap samples and 2 of the features tried per split.

A fit passes over its rows at least once per level of the trees. Trees only tell apart the
bins between their split thresholds, so of a large table, rows in the same bins and
with the same label are fitted as one weighted row. Its weight in a tree is
the number of times that the tree's bootstrap sample draws those rows: all rows count, but
only distinct binned rows are passed over again and again. Partitions of these are bounded.

Such a table's trees have millions of nodes. Only their first levels are fitted by passes over all
rows; the rows that share a leaf there then grow the rest of the tree in one task. The
first levels are an MLlib model, and what is below them is a table, which rows to be scored are
joined to. Smaller forests are MLlib models as a whole.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, exp, factorial, log2
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from loanscope.functions.random import seeded_uniform
from loanscope.operators import subtrees
from loanscope.operators.split import sample_by_class
from loanscope.schema import FEATURE_COLUMNS
from loanscope.session import ensure_checkpoint_dir

# Ship the tree code with the tasks so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(subtrees)

N_TREES = 5
MAX_DEPTH = 30
MAX_BINS = 128
FEATURES_PER_SPLIT = 2
# Rows that are fitted as they are; of more, those in the same bins are put together.
PLAIN_ROWS = 1_000_000
# Rows, about, whose values the split thresholds are taken from.
THRESHOLD_ROWS = 100_000
# Binned rows in one partition of the fit.
PARTITION_ROWS = 200_000
# Distinct binned rows that a leaf of the top trees may hold: about, and at most.
LEAF_ROWS = 50_000
MOST_LEAF_ROWS = 2_000_000


class GrownForest:
    """A forest that no single process needs to hold.

    ``top`` has the bins and the first levels of every tree, ``below`` one row for the tree under each of their leaves.
    """

    def __init__(self, top: PipelineModel, below: DataFrame):
        self.top, self.below = top, below

    @property
    def stages(self) -> list:
        return self.top.stages


def forest_classifier(seed: int, features_per_split: int = FEATURES_PER_SPLIT, depth: int = MAX_DEPTH,
                      **settings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="__features", labelCol="__label", maxDepth=depth, maxBins=MAX_BINS, impurity="gini",
        featureSubsetStrategy=str(features_per_split), subsamplingRate=1.0,
        minInstancesPerNode=1, minInfoGain=0.0, seed=seed, cacheNodeIds=True, maxMemoryInMB=512, **settings)


def forest_pipeline(feature_cols: list[str] = FEATURE_COLUMNS, seed: int = 123) -> Pipeline:
    """The forest over rows as they are."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="__features", handleInvalid="error")
    return Pipeline(stages=[assembler, forest_classifier(
        seed, numTrees=N_TREES, bootstrap=True, predictionCol="__prediction", rawPredictionCol="__raw",
        probabilityCol="__probability")])


def split_thresholds(values: np.ndarray) -> list[float]:
    """Up to MAX_BINS - 1 thresholds midway between neighbouring values, with about as many values in each bin.

    A value that fills more than a bin gets one of its own, with a threshold on either side.
    """
    distinct, counts = np.unique(values, return_counts=True)
    middle = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > MAX_BINS:
        upto, share, chosen = np.cumsum(counts), len(values) / MAX_BINS, []
        for i in range(len(middle)):
            # The next bin is due once its end lies nearer to this threshold than to the one after.
            if (len(chosen) + 1) * share < (upto[i] + upto[i + 1]) / 2:
                chosen.append(i)
        middle = middle[chosen]
    # A feature with a single value still needs a threshold.
    return [float(t) for t in np.unique(middle[np.isfinite(middle)])] or [0.0]


def bins_of(train: DataFrame, n: int, feature_cols: list[str], seed: int, key: str) -> Bucketizer:
    """The bins of every feature of ``n`` rows, as columns ``__bin0``, ``__bin1``, ..."""
    some = train.where(seeded_uniform(seed, F.lit("thresholds"), F.col(key)) < min(1.0, THRESHOLD_ROWS / n))
    values = some.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(feature_cols)]).toPandas()
    return Bucketizer(splitsArray=[[-np.inf, *split_thresholds(values[c].to_numpy()), np.inf] for c in values],
                      inputCols=list(feature_cols), outputCols=[f"__bin{i}" for i in range(len(feature_cols))])


def times_drawn(seed: int, tree: int, key: str) -> Column:
    """How often a tree's bootstrap sample holds a row: a Poisson draw of mean 1."""
    draw = seeded_uniform(seed, F.lit("tree"), F.lit(tree), F.col(key))
    below = np.cumsum([exp(-1) / factorial(n) for n in range(16)])
    return reduce(Column.__add__, [(draw >= float(p)).cast("int") for p in below])


def fit_forest(train: DataFrame, feature_cols: list[str] = FEATURE_COLUMNS,
               label: str = "status", seed: int = 123, key: str = "row_index",
               most_rows: int | None = None, plain_rows: int = PLAIN_ROWS) -> PipelineModel | GrownForest:
    """Fit the forest on ``train``; of more than ``plain_rows`` rows, on the distinct binned ones with their weights.

    Trees grow until their leaves are pure, so the model grows with the distinct binned rows: up to two
    nodes each and tree. Those of a large table stay a distributed table. ``most_rows``
    bounds them: of a larger table, a sample by ``key`` is used in which every class keeps its share.
    """
    if most_rows:
        train = sample_by_class(train, key, label, most_rows, seed)
    data = train.withColumn("__label", F.col(label).cast("double"))
    n = train.count()
    if n <= plain_rows:
        return forest_pipeline(feature_cols, seed).fit(data)
    return _fit_binned(data, bins_of(train, n, feature_cols, seed, key), FEATURES_PER_SPLIT, seed, key)


def _fit_binned(data: DataFrame, bins: Bucketizer, features_per_split: int, seed: int, key: str) -> GrownForest:
    """The top of every tree by passes over all rows, then what grows below each of its leaves in one task."""
    ensure_checkpoint_dir(data.sparkSession)
    trees, bin_cols = range(N_TREES), bins.getOutputCols()
    places = [*bin_cols, "__label"]
    distinct = bins.transform(data).groupBy(*[F.col(c).cast("int").alias(c) for c in places]).agg(
        *[F.sum(times_drawn(seed, t, key)).alias(f"__drawn{t}") for t in trees]).persist()
    try:
        n, classes = distinct.agg(F.count(F.lit(1)), F.max("__label") + 1).first()
        # Rows have fixed places, so the same rows give the same forest however they were partitioned.
        dealt = distinct.repartition(-(-n // PARTITION_ROWS), *places).sortWithinPartitions(*places)
        assembler = VectorAssembler(inputCols=bin_cols, outputCol="__features", handleInvalid="error")
        rows = assembler.transform(dealt).persist()
        try:
            depth = max(1, ceil(log2(n / LEAF_ROWS)) + 2)
            while True:
                top = PipelineModel([bins, assembler, *_top_trees(rows, features_per_split, seed, depth)])
                drawn = _at_leaves(top, rows, [*places, *[f"__drawn{t}" for t in trees]]).withColumn(
                    "__drawn", F.element_at(F.array(*[f"__drawn{t}" for t in trees]), F.col("__tree") + 1)).where("__drawn > 0")
                largest = drawn.groupBy("__tree", "__leaf").count().agg(F.max("count")).first()[0]
                if largest <= MOST_LEAF_ROWS or depth >= MAX_DEPTH:
                    break
                depth = min(MAX_DEPTH, depth + 4)
            grown = drawn.select("__tree", "__leaf", *places, "__drawn").repartition(
                -(-n * N_TREES // PARTITION_ROWS), "__tree", "__leaf")
            return GrownForest(top, _grown_below(grown, bin_cols, classes, features_per_split, seed).checkpoint())
        finally:
            rows.unpersist()
    finally:
        distinct.unpersist()


def _top_trees(rows: DataFrame, features_per_split: int, seed: int, depth: int) -> list:
    """One model per tree, since each has its own weights."""
    def fit(tree: int):
        own = forest_classifier(seed + tree, features_per_split, depth, numTrees=1, bootstrap=False, weightCol=f"__drawn{tree}",
                                predictionCol=f"__top{tree}", rawPredictionCol="", probabilityCol="", leafCol=f"__leaf{tree}")
        return own.fit(rows.where(F.col(f"__drawn{tree}") > 0))

    with ThreadPool(N_TREES) as pool:
        return pool.map(fit, range(N_TREES))


def _at_leaves(top: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``__tree`` and ``__leaf``: every row with assembled bins once per tree, with the top tree's leaf."""
    placed = reduce(lambda df, tree: tree.transform(df), top.stages[2:], rows)
    leaves = F.array(*[vector_to_array(f"__leaf{t}")[0].cast("int") for t in range(N_TREES)])
    return placed.select(*keep, F.posexplode(leaves).alias("__tree", "__leaf"))


def _grown_below(rows: DataFrame, bin_cols: list[str], classes: int, features_per_split: int, seed: int) -> DataFrame:
    """The tree below each leaf of the top trees, one row each."""
    def grow(table: pa.Table) -> pa.Table:
        place = {c: table[c][:1] for c in ("__tree", "__leaf")}
        tree = subtrees.grow(subtrees.bins_in(table, bin_cols), table["__label"].to_numpy(), table["__drawn"].to_numpy(), classes,
                             features_per_split, [seed, *[int(v[0].as_py()) for v in place.values()]])
        return pa.table({**place, "feature": pa.array([tree.feature], pa.list_(pa.int8())),
                         "threshold": pa.array([tree.threshold], pa.list_(pa.int16())),
                         "left": pa.array([tree.left], pa.list_(pa.int32())),
                         "shares": pa.array([tree.shares.ravel()], pa.list_(pa.float64()))})

    return rows.groupBy("__tree", "__leaf").applyInArrow(
        grow, "__tree int, __leaf int, feature array<byte>, threshold array<short>, left array<int>, shares array<double>")


def _classes_of(forest: GrownForest, points: DataFrame, bin_cols: list[str]) -> DataFrame:
    """The class, ``__class``, of distinct points: the one with the largest share over all trees."""
    votes = [f"__votes{c}" for c in range(forest.stages[-1].numClasses)]

    def find(asked: pa.Table, below: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({c: [] for c in (*bin_cols, *votes)}).cast(schema)
        feature, threshold, left, shares = (below[c].chunk(0).flatten().to_numpy() for c in ("feature", "threshold", "left", "shares"))
        found = subtrees.shares_of(subtrees.Tree(feature, threshold, left, shares.reshape(len(feature), -1)),
                                   subtrees.bins_in(asked, bin_cols))
        # Whole numbers add up to the same sum in any order.
        return pa.table({**{c: asked[c] for c in bin_cols}, **dict(zip(votes, np.rint(found * 2.0 ** 40).astype(np.int64).T))})

    schema = pa.schema([*[(c, pa.int32()) for c in bin_cols], *[(c, pa.int64()) for c in votes]])
    asked = _at_leaves(forest.top, forest.stages[1].transform(points), bin_cols)
    found = asked.groupBy("__tree", "__leaf").cogroup(forest.below.groupBy("__tree", "__leaf")).applyInArrow(
        find, ", ".join([*[f"{c} int" for c in bin_cols], *[f"{c} long" for c in votes]]))
    total = F.array(*[F.sum(c) for c in votes])
    return found.groupBy(*bin_cols).agg(total.alias("__total")).select(
        *bin_cols, (F.array_position("__total", F.array_max("__total")) - 1).cast("int").alias("__class"))


def predict(model: PipelineModel | GrownForest, df: DataFrame, output: str = "prediction") -> DataFrame:
    """``df`` with the model's class (0 or 1) as an int column."""
    if not isinstance(model, GrownForest):
        scored = model.transform(df)
        added = [c for c in scored.columns if c not in df.columns]
        return scored.withColumn(output, F.col("__prediction").cast("int")).drop(*added)
    # Rows in the same bins get the same class, so each distinct point is looked up once.
    bin_cols = model.stages[0].getOutputCols()
    binned = model.stages[0].transform(df).withColumns({c: F.col(c).cast("int") for c in bin_cols})
    classes = _classes_of(model, binned.select(*bin_cols).distinct(), bin_cols)
    return binned.join(classes, bin_cols).select(*[F.col(f"`{c}`") for c in df.columns if c != output], F.col("__class").alias(output))
