"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame.  It is
written as Parquet and read again before the next stage, so a lost executor
costs at most one stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import content_sort, language, packing, simhash, toxicity
from spokehouse.llm.jobs import TOXIC_FROM, byte_bpe_file
from spokehouse.session import scratch_root

# a text that fits no language profile better shares next to no n-gram with any, such as one in another script
LEAST_FIT = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model, keep=[F.struct("*").alias("_row"), "text"])
    return scored.where(F.col("score") < TOXIC_FROM).select("_row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has profiles of; all others and texts without letters go."""
    profiles = language.learn_profiles(docs)
    named = language.predict_language(docs, profiles, keep=[F.struct("*").alias("_row"), "text"])
    return named.where(F.col("fit") >= LEAST_FIT).select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return content_sort.drop_exact_copies(docs, keep="smallest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, byte_bpe_file())


STAGES = [("toxicity", drop_toxic), ("language", drop_unidentified), ("exact copies", drop_exact_copies),
          ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored under the session's shared folder."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
