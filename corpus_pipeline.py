"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents that it keeps. The last one
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, language, near_copies, packing, queries, secrets
from tillroll.session import apply_recommended_conf, new_workspace, read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without a doc_id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages and drop documents in none: those without a text or without letters.

    A low score alone is no reason to drop a document. Short, mixed and
    upper-case texts score low too. If no document has a language, none can be
    learned, and all stay.
    """
    model = language.train_language_model(docs)
    if model is None:
        return docs
    return language.fill_languages(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return _without(docs, near_copies.group_near_copies(docs).where("not kept"))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the text; every document stays."""
    redacted = secrets.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.pack_documents(docs, queries.tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    apply_recommended_conf(spark)
    docs = read_table(spark, data_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
