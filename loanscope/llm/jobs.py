"""Corpus jobs over a folder of tables: each takes a session and the folder's path."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.attribution import section_tokens
from loanscope.llm.bytestrings import remove_repeated_strings
from loanscope.llm.clusters import centroid_clusters
from loanscope.llm.codebooks import product_codes
from loanscope.llm.leakage import leaked_passages
from loanscope.llm.matrices import packed_matrices
from loanscope.llm.neighbours import nearest_neighbours
from loanscope.llm.packing import pack_documents
from loanscope.llm.pages import main_texts
from loanscope.llm.privacy import KINDS, private_spans
from loanscope.llm.simhash import near_duplicates
from loanscope.llm.storage import bound_batches, saved
from loanscope.llm.tokens import default_tokenizer
from loanscope.llm.toxicity import fit_toxicity, toxic_documents
from loanscope.llm.windows import remove_repeated_windows
from loanscope.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), default_tokenizer())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones.

    The remaining fifth, chosen by the CRC-32 of the id's text, is held out for
    measuring the scores.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return toxic_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest rows by inner product for every twentieth embedding."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed token-id matrices of 2048 columns."""
    return packed_matrices(_table(spark, data_dir, "documents"), default_tokenizer())


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every paragraph of every document, from one encoding of the whole text."""
    return section_tokens(_table(spark, data_dir, "documents"), default_tokenizer())


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word windows that occur earlier."""
    return remove_repeated_windows(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "removed")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    return remove_repeated_strings(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), "removed")


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans with disclosing terms."""
    found = private_spans(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts[:-1], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), counts[-1])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return leaked_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(str(int(n)) for n in numbers).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-part codes of all embeddings, with their errors by vector and by label."""
    codes, books = product_codes(_table(spark, data_dir, "embeddings"))
    codes = saved(codes, "codes")
    # Written first, so that Spark knows how small the totals are and leaves the codes in place.
    labels = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "totals")
    listed = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"]), "left").select(
        "vec_id", listed.alias("code"), "error", "label_error", F.lit(_digest(books.ravel())).alias("codebooks_sha256"), "label")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with the spread of each cluster and of all."""
    found, centroids = centroid_clusters(_table(spark, data_dir, "embeddings"))
    found = saved(found, "clusters")
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = spark.createDataFrame([(i, sums.get(i), sum(sums.values()), _digest(c)) for i, c in enumerate(centroids)],
                                    "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other parts of the template."""
    return main_texts(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_template")
