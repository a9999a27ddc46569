"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before it kept and the
folder of tables, and returns the documents with its decisions applied; the last
one returns where each document stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.decontamination import find_leaks
from agentlens.llm.language import UNKNOWN, learn_profiles, learning_row, predict_language, usual_score
from agentlens.llm.packing import pack_documents
from agentlens.llm.private_data import redact
from agentlens.llm.similarity import row_key, text_classes
from agentlens.llm.tables import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row's ``key`` and, as ``doc``, all its columns, whatever their names."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts that look like none of the labelled languages."""
    profiles = learn_profiles(docs.where(learning_row(3)))
    usual = usual_score(docs.where(~learning_row(3)), profiles)
    predicted = predict_language(docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")), profiles)
    kept = [F.col(c) if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns]
    return predicted.where((F.col("lang_pred") != UNKNOWN) & usual).select(*kept)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once; one without an id only if none has any."""
    classes = text_classes(docs)
    ids = docs.select(row_key().alias("key"), "doc_id").distinct()
    # Classes of one key, most of all, need no choice.
    several = classes.join(classes.groupBy("class").count().where("count > 1").select("class"), "class", "left_semi")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = several.join(ids, "key").groupBy("class").agg(F.min(rank)["key"].alias("kept"))
    copies = stored(several.join(kept, "class").where("key <> kept").select("key"))
    repeated = stored(classes.where("n_rows > 1").select("key").join(copies, "key", "left_anti"))
    keyed = _keyed(docs).join(copies, "key", "left_anti")
    once = keyed.join(repeated, "key", "left_anti")
    return once.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question."""
    leaks = find_leaks(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Spark knows the size of a stored table, and moves texts only if it must.
    return _keyed(docs).join(stored(leaks.select(F.col("doc_id").alias("key")).distinct()), "key", "left_anti").select("doc.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
