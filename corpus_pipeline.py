"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before kept, and works on all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm import decontamination, near_duplicates, pieces, secrets, toxicity
from millstone.llm.batches import bound_batches
from millstone.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the toxicity threshold; null and empty texts stay."""
    bound_batches(spark)
    tagger = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.tag(F.col("text"), tagger)["score"] < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Of rows that repeat an id one stays.  Rows without an id all stay.
    """
    bound_batches(spark)
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti")
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return rest.withColumn("_nameless", nameless).dropDuplicates(["doc_id", "_nameless"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    bound_batches(spark)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.contaminated(docs, items).where(F.size("leaks") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mark and ``n_chars`` brought up to date."""
    bound_batches(spark)
    forest = secrets.fit(secrets.starter_findings())
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), forest))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text again."""
    bound_batches(spark)
    return pieces.tokenize(docs, pieces.read_model()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    Each result is written to a new folder under the shared checkpoint folder and
    read from there, so a lost executor never makes an earlier stage run again.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
