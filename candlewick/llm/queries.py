"""Whole-table jobs over a folder of Parquet tables: each applies one operator and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import archive, extraction, language_model, lexical, mixing, near_documents, near_vectors, packing, passages, quality, tokens, toxicity, url_rules

from candlewick.plans.storage import new_folder


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Base counts and the quality cascade's verdict for every document."""
    return quality.judge(_table(spark, tables, "documents"))


#: Host, path and verdict of the site rules.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The longest site rule that fits each page's URL, and its verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.apply_rules(_table(spark, tables, "pages").select("page_id", "url"), rules).drop("url")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of sources weighed 1, 2, 3 in turn takes."""
    taken = mixing.with_copies(_table(spark, tables, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of all documents with a checksum of their ids, and where they lie in their sequences."""
    pieces = tokens.pieces(docs, tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests.checkpoint())


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's token pieces lie in sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, tables, "documents"))


def held_out(key: str = "doc_id"):
    """Rows whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def toxicity_index(docs: DataFrame, labels: DataFrame) -> toxicity.Index:
    """Learn from the labelled documents that are not held out, drawn before their texts are fetched."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MOST_EXAMPLES)
    return toxicity.fit(docs, docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


#: Documents from this score on count as toxic.
TOXIC = 0.3


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, from labels of documents that are not held out."""
    docs = _table(spark, tables, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity_index(docs, _table(spark, tables, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as web archives, then read every capture back through the index."""
    pages, folder = _table(spark, tables, "pages"), new_folder(spark, "archive")
    archive.write_archive(pages, folder)
    found = archive.read_captures(spark, folder, pages.select(url_rules.host(F.col("url")).alias("host")), payload=False)
    return found.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract_text(_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors.link(_table(spark, tables, "embeddings"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_documents.link(_table(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What the removal of passages of 20 words or more that occur earlier leaves of every document."""
    left = passages.remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best documents for every item of the benchmark."""
    return lexical.search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def modelled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document under a language model that has not seen one in seven of them."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit(docs.where(~unseen))
    columns = "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    return language_model.score(docs, model).select("doc_id", unseen.alias("held_out"), *columns)
