"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a frame that is written and read again
as the next stage's docs. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm import exact_dedup, packing, sanitise, simhash, toxicity
from funnelhouse.llm.common import stored, table

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on all labelled ones, doesn't find toxic."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity_score(spark, model, docs["text"]) < TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly equal texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and terms that reveal it replaced in the text."""
    clean = sanitise.sanitise(docs).select("row.*", F.col("clean_text").alias("clean text"))
    return clean.withColumns({"text": F.col("clean text"), "n_chars": F.length("clean text").cast("long")}).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document, with its ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("personal_data", remove_personal_data), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
