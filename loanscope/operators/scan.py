"""Running totals over ordered groups that stay balanced under skew.

A running sum over ``Window.partitionBy(group).orderBy(...)`` puts a whole
group into one task. That is right for nearly all groups, but one borrower may
hold a large share of all loans. So the rows are shuffled once, by group,
and only groups of more than ``WHOLE_ROWS`` rows are cut further:

1. such a group is cut into *chunks*: consecutive runs of its order, given by
   ``chunk_cols`` (a prefix of the sort key);
2. chunk totals are a plain aggregation, combined map-side before the shuffle, and
   an exclusive running sum over them gives each chunk its offset;
3. a running sum inside each chunk, plus the chunk's offset, gives the
   group-wide running total of every row. The join of rows to offsets uses the
   same keys as the running sum, so it needs no shuffle of its own.

The large groups are sent to every task: of n rows there are at most n /
``WHOLE_ROWS``, a million for a trillion rows.

All key columns must be non-null; encode nulls into extra key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that a task sorts without trouble.
WHOLE_ROWS = 1 << 20


def running_totals(df: DataFrame, group_cols: Sequence[str],
                   chunk_cols: Sequence[str], order_cols: Sequence[Column | str],
                   measures: dict[str, Column]) -> DataFrame:
    """Add ``name`` = inclusive running sum of each measure to every row.

    The order of a group is ``chunk_cols`` then ``order_cols``; the chunk
    columns must be ordered the same way as the full sort key. Rows that
    tie on the whole key receive distinct consecutive totals in an
    arbitrary order among themselves.
    """
    rows = df.select("*", *[expr.alias(f"__m_{name}") for name, expr in measures.items()])
    large = F.broadcast(df.groupBy(*[F.col(g).alias(f"__l_{g}") for g in group_cols]).count()
                        .where(F.col("count") > WHOLE_ROWS).drop("count").withColumn("__large", F.lit(True)))
    is_large = [F.col(g) == F.col(f"__l_{g}") for g in group_cols]

    before = (Window.partitionBy(*group_cols).orderBy(*chunk_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = rows.join(large, is_large).groupBy(*group_cols, *chunk_cols).agg(
        *[F.sum(f"__m_{name}").alias(f"__c_{name}") for name in measures])
    offsets = totals.select(*[F.col(c).alias(f"__o_{c}") for c in (*group_cols, *chunk_cols)],
                            *[F.sum(f"__c_{name}").over(before).alias(f"__before_{name}") for name in measures])

    # Chunk keys are null in groups that stay whole.
    cut = rows.join(large, is_large, "left").withColumns(
        {f"__k_{c}": F.when(F.col("__large"), F.col(c)) for c in chunk_cols})
    keys = [*group_cols, *[f"__k_{c}" for c in chunk_cols]]
    placed = cut.join(offsets, [F.col(k) == F.col(f"__o_{c}") for k, c in zip(keys, (*group_cols, *chunk_cols))], "left")
    upto = (Window.partitionBy(*keys).orderBy(*chunk_cols, *order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select(*df.columns, *[
        (F.coalesce(f"__before_{name}", F.lit(0)) + F.sum(f"__m_{name}").over(upto)).alias(name) for name in measures])
