"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import mixing, near_documents, passages, queries, toxicity
from candlewick.plans.storage import new_folder, remove_own_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score as not toxic."""
    index = queries.toxicity_index(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score(docs, index).where(F.col("score") < queries.TOXIC).drop("score", "evidence")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without an id are kept."""
    kept = near_documents.link(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which no word is left go."""
    left = passages.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_words") > 0, F.col("kept_text"))
    return left.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources come close to their target weights."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where the documents' token pieces lie in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to documents; each result is written to the shared folder and read again.

    A stage's result is removed once the next one is stored.
    """
    result = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_folder(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, result, tables).write.parquet(f"{folder}/{place}")
        result = spark.read.parquet(f"{folder}/{place}")
        if place:
            remove_own_folder(spark, f"{folder}/{place - 1}")
    return result
