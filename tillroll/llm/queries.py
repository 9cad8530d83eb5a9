"""The operators applied to whole tables in a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    article_text,
    chats,
    collocations,
    contamination,
    language,
    near_copies,
    packing,
    quality_rules,
    repeats,
    secrets,
    toxicity,
    vectors,
    whitening,
)
from tillroll.session import apply_recommended_conf, read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, data_dir, name)


def _fold(folds: int) -> Column:
    """A document's fold, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The default tokenizer: the byte-level one in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that start earlier in the corpus."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts by known shape."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))

    def listed(spans: Column | str) -> Column:
        one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(k) for k in ("assign", "access", "hex")),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training text for every logged conversation that no other one continues."""
    return chats.render_chats(_table(spark, data_dir, "conversations"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.group_near_copies(_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = article_text.extract_articles(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned on two folds of three."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(_fold(3) != 1))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences."""
    return with_checksums(packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned on four folds of five."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    found = toxicity.score_toxicity(docs, model)
    return found.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return vectors.find_near_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return contamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading components; a deviation that passes 64 bits is null."""
    vectors_table = _table(spark, data_dir, "embeddings")
    found = whitening.whiten(vectors_table, whitening.fit_whitening(vectors_table))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases that stand out most."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document, and whether its quality lets it stay."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))
