"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept. All but the last return the columns of
the document table; the last returns where each piece of each document is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.llm.decontamination import leaked_passages
from keytext.llm.line_dedup import drop_repeated_lines
from keytext.llm.near_duplicates import near_duplicate_components
from keytext.llm.packing import pack_documents
from keytext.llm.quality import held_out, quality_model, quality_score
from keytext.sources.tables import read_table
from keytext.workspace import stored

QUALITY_LEAST = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier gives less than a 0.3 chance of being good."""
    model = quality_model(docs, read_table(spark, tables_dir, "labels"), ~held_out(5, 0))
    return docs.where(quality_score(F.col("text"), model) >= QUALITY_LEAST)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts lines that many documents repeat; a document may end up empty but stays."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    repeats = near_duplicate_components(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    leaks = leaked_passages(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table, each stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
