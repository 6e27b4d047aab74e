"""The operators applied to whole tables of a folder, with the settings used in production.

Each function takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm import (bpe, exact_dedup, infilling, language_id, language_model, neighbours, packing, sanitise, sharding,
                             simhash, toxicity, warc)
from funnelhouse.llm.common import fold, hex_bytes, stored, table
from funnelhouse.session import new_workspace

SHARD_BYTES = 64 << 20
TOXIC_SCORE = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: size, digest and kind of each record."""
    files = warc.write_archives(table(spark, folder, "pages"), new_workspace(spark, "archives"))
    records = stored(warc.read_records(warc.index_archives(files)).select(
        F.col("record_id").cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url"), "records")
    whole = records.filter("record_type = 'response'")
    copies = records.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        whole.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to")
    return whole.unionByName(copies)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens next to related ones."""
    return packing.pack_documents(table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json")).drop("ids")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    groups = exact_dedup.duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", hex_bytes(F.col("digest"))).drop("digest")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-level BPE and decode them again: counts and digests."""
    path = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.encode_texts(table(spark, folder, "documents"), path, decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; one fold in four is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; one fold in three is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text and read back which shard holds each."""
    written = sharding.write_shards(table(spark, folder, "documents"), new_workspace(spark, "sharded-documents"), SHARD_BYTES)
    found = written.select("document.doc_id", F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("bytes"), "shard")
    sizes = found.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return found.join(sizes, "shard").select("doc_id", "bytes", "shard", "shard_bytes", "shard_rows")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind and where it stands."""
    found = sanitise.sanitise(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in sanitise.KINDS], F.sha2(sanitise.span_text(F.col("base")), 256).alias("base_sha256"),
                        sanitise.span_text(F.col("spans")).alias("spans"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and put them back: sizes and digests."""
    moved = infilling.restore(infilling.rearrange(table(spark, folder, "documents"), seed=7))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("text", 256).alias("restored_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a backoff model; one fold in five is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 1
    hashed = language_model.tokenized(docs, ~held_out)
    vocabulary = language_model.learn_words(hashed)
    blocks = language_model.numbered(hashed, vocabulary)
    model = language_model.train(blocks, vocabulary)
    return language_model.score(blocks, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                      F.lit(model.rates.tokens).cast("long").alias("train_tokens"), "base_score", "score")
