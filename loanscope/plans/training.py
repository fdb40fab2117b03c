"""Training, evaluation and the sampling jobs behind them.

The training job fills missing features with 0, grows every smaller class
to the size of the largest by SMOTE, splits the balanced rows 70/30 by
class, fits the five-tree forest on the training side, reports hold-out
metrics and saves the model. The balanced table is written beside the model, so
that the forest's passes and the evaluation read it, and a run that fails
later resumes from it without a new neighbour search. One seed drives
oversampling, split and forest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import metrics as M
from loanscope.operators.model import fit_forest, predict
from loanscope.operators.neighbours import approx_neighbours, exact_neighbours
from loanscope.operators.smote import deficits, smote
from loanscope.operators.split import approx_split, class_counts, stratified_split
from loanscope.plans.features import training_rows
from loanscope.schema import DEFAULT_AS_OF, FEATURE_COLUMNS, FEATURE_FILE_SCHEMA
from loanscope.session import ensure_checkpoint_dir, fresh_path, scoped_path
from loanscope.sources.provenance import current, digest_of, note_source, source_of
from loanscope.sources.sinks import latest_path, load_model, model_exists, read_table, save_model, write_table
from loanscope.sources.tables import (read_feature_file, read_loan_history, table_path,
                                     with_file_row_index)

SEED = 123
TEST_SIZE = 0.3
K = 5
KEY = "row_index"
LABEL = "status"


def feature_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imported feature file with each row's 0-based file position."""
    return read_feature_file(spark, table_path(data_dir, "feature_rows"))


def filled(c: str):
    """A feature as a double with null and NaN replaced by 0."""
    value = F.col(c).cast("double")
    return F.coalesce(F.when(~F.isnan(value), value), F.lit(0.0)).alias(c)


def filled_feature_rows(spark: SparkSession, data_dir: str, row_index: bool = True) -> DataFrame:
    """row_index (if asked for), the five features with null as 0, and status with null as 0."""
    df = read_feature_file(spark, table_path(data_dir, "feature_rows"), row_index)
    return df.select(*[KEY] * row_index, *[filled(c) for c in FEATURE_COLUMNS],
                     F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))


def loan_training_rows(spark: SparkSession, data_dir: str,
                       as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Training rows built from the loan history, keyed by file position."""
    loans = read_loan_history(spark, table_path(data_dir, "loan_history"), row_index=True)
    rows = training_rows(loans, as_of, keep=[KEY])
    return rows.select(KEY, *FEATURE_COLUMNS, LABEL)


def rows_from_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Training rows from a written feature table, keyed by file position."""
    df = with_file_row_index(spark.read.parquet(latest_path(spark, path) or path))
    return df.select(KEY, *[filled(c) for c in FEATURE_COLUMNS],
                     F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))


# ---------------------------------------------------------------- sampling jobs

def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of the feature file and each class's deficit to the largest."""
    rows = filled_feature_rows(spark, data_dir, row_index=False)
    largest = max(class_counts(rows, LABEL).values(), default=0)
    counts = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(LABEL, "n", (F.lit(largest) - F.col("n")).cast("bigint").alias("deficit"))


def _minority_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[int, int]]:
    rows = filled_feature_rows(spark, data_dir)
    counts = class_counts(rows, LABEL)
    smaller = [c for c, d in deficits(counts).items() if d > 0]
    return rows.where(F.col(LABEL).isin(smaller)), counts


def _as_neighbour_table(nb: DataFrame) -> DataFrame:
    return nb.select(F.col("row_key").alias(KEY), "rank",
                     F.col("neighbour_key").alias("neighbour_index"), "distance")


def minority_neighbours(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Exact k nearest same-class neighbours of every minority-class row."""
    minority, _ = _minority_rows(spark, data_dir)
    return _as_neighbour_table(exact_neighbours(minority, KEY, LABEL, FEATURE_COLUMNS, k))


def approx_minority_neighbours(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Approximate k nearest same-class neighbours, for inputs too big for the exact search."""
    minority, _ = _minority_rows(spark, data_dir)
    return _as_neighbour_table(approx_neighbours(minority, KEY, LABEL, FEATURE_COLUMNS, k))


def smote_oversample(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """The feature file balanced by SMOTE, new rows numbered after the originals."""
    rows = filled_feature_rows(spark, data_dir)
    return smote(spark, rows, KEY, LABEL, FEATURE_COLUMNS, k=k, seed=seed).select(
        KEY, *FEATURE_COLUMNS, LABEL, "synthetic")


def stratified_split_job(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE,
                         seed: int = SEED) -> DataFrame:
    """Seeded train/test split of the feature file with exact per-class quotas."""
    rows = filled_feature_rows(spark, data_dir)
    return stratified_split(rows, KEY, LABEL, test_size, seed).select(KEY, LABEL, "split")


def approx_stratified_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE,
                            seed: int = SEED) -> DataFrame:
    """Seeded split by an independent draw per row: shares only about test_size."""
    rows = filled_feature_rows(spark, data_dir)
    return approx_split(rows, KEY, test_size, seed).select(KEY, LABEL, "split")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of always predicting class 0, the bar a model must beat."""
    rows = filled_feature_rows(spark, data_dir, row_index=False).withColumn("prediction", F.lit(0))
    return M.classification_report(rows, LABEL, "prediction").drop("n")


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full 2x2 confusion grid of the always-0 baseline, zero cells included."""
    rows = filled_feature_rows(spark, data_dir, row_index=False).withColumn("prediction", F.lit(0))
    return M.confusion_grid(spark, rows, LABEL, "prediction")


def incomplete_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-file rows batch scoring skips, with the names of their null columns."""
    df = feature_file(spark, data_dir)
    names = [f.name for f in FEATURE_FILE_SCHEMA.fields]
    missing = F.filter(F.array(*[F.when(_is_missing(df, c), F.lit(c)) for c in names]),
                       lambda x: x.isNotNull())
    return df.select(KEY, missing.alias("null_columns")).where(F.size("null_columns") > 0)


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if df.schema[c].dataType.typeName() in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in any of ``columns``, by default the declared feature file's."""
    cond = None
    for name in columns or FEATURE_FILE_SCHEMA.names:
        c = ~_is_missing(df, name)
        cond = c if cond is None else cond & c
    return df.where(cond)


# ---------------------------------------------------------------- training jobs

def default_model_path(spark: SparkSession, data_dir: str, source: str = "loan_history",
                       seed: int = SEED, as_of: str | None = DEFAULT_AS_OF) -> str:
    """Where the training job keeps the model fitted from ``source`` in ``data_dir`` for a date."""
    return scoped_path(spark, "models", data_dir, source, str(seed), str(as_of))


def _balanced(spark: SparkSession, rows: DataFrame, path: str, made_from: str | None, split_first: bool,
              test_size: float, seed: int, k: int, features: list[str], label: str) -> DataFrame:
    """The table that the forest is fitted and measured on, written once under ``path``.

    Holds the rows and the synthetic ones, and with ``split_first`` the column ``split``.
    """
    if made_from is None or source_of(spark, path) != made_from:
        ensure_checkpoint_dir(spark)
        # The rows feed several small driver-side steps (class counts, the neighbour search's
        # sample and boxes); cut the lineage once so the feature job behind them runs once.
        rows = rows.select(KEY, *features, label).checkpoint()
        if split_first:
            split = stratified_split(rows, KEY, label, test_size, seed)
            test = split.where(F.col("split") == "test").withColumn("synthetic", F.lit(False))
            first_new = (rows.agg(F.max(KEY)).first()[0] or -1) + 1
            balanced = smote(spark, split.where(F.col("split") == "train").drop("split"), KEY, label, features, k, seed,
                             first_new_key=first_new).withColumn("split", F.lit("train")).unionByName(test)
        else:
            balanced = smote(spark, rows, KEY, label, features, k, seed)
        written = write_table(balanced, path)
        if made_from:
            note_source(spark, written, made_from)
    return read_table(spark, path)


def training_digest(spark: SparkSession, made_from: str, split_first: bool = False, test_size: float = TEST_SIZE,
                    seed: int = SEED, k: int = K, features: list[str] = FEATURE_COLUMNS, label: str = LABEL) -> str:
    """What a model is noted to be made from: the source of its rows and the settings of the training job."""
    return digest_of(spark, [], made_from, split_first, test_size, seed, k, tuple(features), label)


def train_evaluate(spark: SparkSession, rows: DataFrame, model_path: str,
                   split_first: bool = False, force: bool = False,
                   test_size: float = TEST_SIZE, seed: int = SEED, k: int = K,
                   features: list[str] = FEATURE_COLUMNS, label: str = LABEL,
                   made_from: str | None = None, most_rows: int | None = None) -> DataFrame:
    """Oversample, split, fit, evaluate and save; returns the one-row report.

    ``rows`` holds a unique non-negative ``row_index``, the features and the
    label, all filled. With ``split_first`` only the training side is
    oversampled and the forest is measured on untouched real rows. An
    existing model at ``model_path`` is kept (and evaluated) unless ``force``.

    ``made_from`` identifies the rows' source (see :mod:`loanscope.sources.provenance`). With it,
    balanced rows that an earlier, perhaps failed, run left under ``model_path`` are used
    again, and a model made from another source is replaced. ``most_rows`` bounds the rows that the
    forest is fitted on, and with them the model's size.
    """
    made_from = made_from and training_digest(spark, made_from, split_first, test_size, seed, k, features, label)
    table = _balanced(spark, rows, f"{model_path}/balanced", made_from, split_first, test_size, seed, k, features, label)
    split = table if split_first else stratified_split(table, KEY, label, test_size, seed)
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    if force or not (current(spark, model_path, made_from) if made_from else model_exists(spark, model_path)):
        written = save_model(fit_forest(train, features, label, seed, KEY, most_rows), model_path)
        if made_from:
            note_source(spark, written, made_from)
    report = M.classification_report(predict(load_model(model_path, spark), test), label, "prediction")
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    return report.select(F.lit(n_train if split_first else n_train + n_test).cast("bigint").alias("n_balanced"),
                         F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_test).cast("bigint").alias("n_test"),
                         "accuracy", "precision", "recall", "tn", "fp", "fn", "tp")


def train_and_evaluate(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       force: bool = False, as_of: str | None = DEFAULT_AS_OF,
                       most_rows: int | None = None) -> DataFrame:
    """The training job on features built from the loan history (SMOTE before the split)."""
    path = model_path or default_model_path(spark, data_dir, as_of=as_of)
    made_from = digest_of(spark, [table_path(data_dir, "loan_history")], as_of or str(date.today()))
    return train_evaluate(spark, loan_training_rows(spark, data_dir, as_of), path, force=force,
                          made_from=made_from, most_rows=most_rows)


def train_split_first(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Split first, oversample the training side only, measure on untouched rows."""
    path = model_path or fresh_path(spark, "models")
    return train_evaluate(spark, loan_training_rows(spark, data_dir, as_of), path,
                          split_first=True, force=True)


def train_from_feature_file(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            force: bool = False) -> DataFrame:
    """The training job on the imported feature file instead of built features."""
    path = model_path or default_model_path(spark, data_dir, "feature_rows")
    return train_evaluate(spark, filled_feature_rows(spark, data_dir), path, force=force)


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """The model the training job saved; trained first only for the default path.

    An explicit ``model_path`` that holds no model raises FileNotFoundError.
    """
    if model_path:
        return load_model(model_path, spark)
    path = default_model_path(spark, data_dir)
    if not model_exists(spark, path):
        train_and_evaluate(spark, data_dir, path).collect()
    return load_model(path, spark)


def evaluate_untouched(spark: SparkSession, data_dir: str,
                       model_path: str | None = None) -> DataFrame:
    """The saved model measured on the complete real rows of the feature file."""
    model = saved_model(spark, data_dir, model_path)
    rows = complete_rows(feature_file(spark, data_dir))
    report = M.classification_report(predict(model, rows), LABEL, "prediction")
    return report.select("n", "accuracy", "precision", "recall", "tn", "fp", "fn", "tp")
