"""From raw documents to packed training sequences, in five stages.

Every stage takes (session, documents, folder of tables) and works on all that
the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.leakage import leaked_passages
from loanscope.llm.packing import pack_documents
from loanscope.llm.privacy import sanitise_documents
from loanscope.llm.simhash import near_duplicates
from loanscope.llm.storage import bound_batches, saved
from loanscope.llm.tokens import default_tokenizer
from loanscope.llm.toxicity import fit_toxicity, toxic_documents
from loanscope.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under a hash of id and text, so that rows sharing an id, or without one, are judged apart."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key in ``_keyed`` is among ``rejected``.

    The keys are written first, so that Spark knows their size when it plans the
    join and moves the texts only if the keys are too many to send to every task.
    """
    keys = saved(rejected.select(F.col("doc_id").alias("__rejected")).distinct(), "rejected")
    return docs.join(keys, F.xxhash64(docs["doc_id"], docs["text"]) == keys["__rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by the labels of the folder."""
    bound_batches(spark)
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _without(docs, toxic_documents(_keyed(docs), model).filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat with the same id and text, one stays. Rows without an id
    are compared with each other by their exact text only.
    """
    bound_batches(spark)
    groups = saved(near_duplicates(docs), "groups")
    others = saved(groups.filter("doc_id <> component_id").select("doc_id"), "rejected")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy(F.col("doc_id").alias("__id")).count().filter("count > 1").select("__id")
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["__id"])
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or reworded."""
    bound_batches(spark)
    return _without(docs, leaked_passages(_keyed(docs), spark.read.parquet(table_path(sf_dir, "benchmark"))))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and terms that disclose it; ``n_chars`` follows the new text."""
    bound_batches(spark)
    clean = sanitise_documents(docs)
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return clean if size is None else clean.withColumn("n_chars", size)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document's tokens in training sequences."""
    bound_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
