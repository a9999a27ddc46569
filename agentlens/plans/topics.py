"""What users ask about: topics of the user message summaries.

Summaries are tokenised on Unicode letters and digits, stop words removed,
weighted by TF-IDF and clustered with k-means (Spark ML, distributed).  Each
topic is reported with its message count and its most frequent terms.
Whole summaries are used; nothing is truncated or sampled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


TOPIC_SCHEMA = "topic int, messages bigint, share double, top_terms string"


def topic_words(texts: DataFrame) -> DataFrame:
    """The words of each ``text`` that can tell its topic."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2,
                               toLowercase=True)
    return StopWordsRemover(inputCol="tokens", outputCol="words").transform(tokenizer.transform(texts)).select("words")


def topic_model(k: int = 8, seed: int = 7, features: int = 1 << 18) -> Pipeline:
    """TF-IDF and k-means over ``words``.

    Terms are hashed into ``features`` weights, so every term counts and no
    vocabulary is gathered.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic"),
    ])


def intent_topics(intent: DataFrame, k: int = 8, top_terms: int = 8, seed: int = 7) -> DataFrame:
    """One row per topic: size, share of messages and its most frequent terms."""
    texts = intent.filter(F.col("raw_user_prompt").isNotNull()).select(F.col("raw_user_prompt").alias("text"))
    if texts.isEmpty():
        return intent.sparkSession.createDataFrame([], TOPIC_SCHEMA)
    # Each fitting step reads the words again.
    words = topic_words(texts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # k-means needs as many different messages as topics.
        different = words.select(F.array_sort(F.array_distinct("words"))).distinct().limit(k).count()
        found = topic_model(k=different, seed=seed).fit(words).transform(words) if different > 1 \
            else words.withColumn("topic", F.lit(0))
    finally:
        words.unpersist()
    assigned = found.select(F.col("topic").cast("int").alias("topic"), "words")
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    counts = (assigned.select("topic", F.explode(F.array_distinct("words")).alias("term"))
              .groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n")))
    rank = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("term").asc())
    top = (counts.withColumn("r", F.row_number().over(rank)).filter(F.col("r") <= top_terms)
           .groupBy("topic")
           .agg(F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("r", "term"))),
                                             lambda x: x["term"])).alias("top_terms")))
    total = Window.partitionBy()
    return (sizes.join(top, "topic", "left")
            .select("topic", "messages",
                    (F.col("messages") / F.sum("messages").over(total)).alias("share"), "top_terms")
            .orderBy(F.col("messages").desc(), "topic"))
