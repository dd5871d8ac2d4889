"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result as
Parquet under the session's shared work folder and reads it again, so a later failure never repeats
finished stages' work and plans stay short.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm.contamination import find_questions
from kegstack.llm.language import fit_languages, identify_languages
from kegstack.llm.lines import drop_repeated_lines
from kegstack.llm.near import near_duplicates
from kegstack.llm.packing import pack_documents
from kegstack.session import fresh_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in a language; null, empty and letterless texts go."""
    known = identify_languages(docs, fit_languages(docs)).filter("lang_pred != 'und'").select("doc_id")
    return docs.join(known, "doc_id", "left_semi").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines; a document of which nothing is left goes."""
    kept = drop_repeated_lines(docs).filter("text != '' OR n_removed = 0")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near copies."""
    first = near_duplicates(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark text."""
    found = find_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_copy),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
