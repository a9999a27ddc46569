"""Packing documents into training sequences of a fixed length, best fit first.

A sequence holds at most one document of each source and at most one of each
cluster of duplicates.  Open sequences are kept in order of the room left; a
document goes to the first, so the tightest, that has room for it and neither
its source nor its cluster.  Documents longer than a sequence fill whole
sequences of their own and only the rest is packed.

Documents are dealt evenly over shards by their hash, and each shard is packed
by itself, so a hot source or cluster is spread over all tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.similarity import row_key, text_classes

CAPACITY = 8192
SHARD_DOCUMENTS = 4096


def best_fit(lengths: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """The bin of each item, longest first; ``conflicts`` are bitmaps, and items of one bin share no bit."""
    bins: list[int] = [0] * len(lengths)
    open_: list[tuple[int, int]] = []
    held: list[int] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need, own = lengths[item], conflicts[item]
        at = bisect_left(open_, (need, -1))
        while at < len(open_) and held[open_[at][1]] & own:
            at += 1
        if at < len(open_):
            room, chosen = open_.pop(at)
        else:
            room, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= own
        bins[item] = chosen
        if room > need:
            insort(open_, (room - need, chosen))
    return bins


def _pack_shard(capacity: int):
    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "cluster"], ignore_index=True)
        sources = {s: i for i, s in enumerate(sorted(shard["source"].dropna().unique()))}
        shared = [c for c, n in Counter(shard["cluster"]).items() if n > 1]
        clusters = {c: len(sources) + i for i, c in enumerate(shared)}
        bits = [(1 << sources[s] if s in sources else 0) | (1 << clusters[c] if c in clusters else 0) for s, c in zip(shard["source"], shard["cluster"], strict=True)]
        whole, rest = shard["n_tokens"] // capacity, shard["n_tokens"] % capacity
        packed = rest > 0
        bins = iter(best_fit(rest[packed].tolist(), [b for b, p in zip(bits, packed, strict=True) if p], capacity))
        rows, used = [], int(packed.sum())
        for doc, n, left in zip(shard["doc_id"], whole, rest, strict=True):
            for piece in range(n):
                rows.append((used, doc, piece * capacity, capacity))
                used += 1
            if left:
                rows.append((next(bins), doc, n * capacity, left))
        found = pd.DataFrame(rows, columns=["sequence", "doc_id", "first_token", "n_tokens"]).astype({"doc_id": "Int64"})
        found = found.sort_values(["sequence", "n_tokens", "doc_id"], ascending=[True, False, True], ignore_index=True)
        found["position"] = found.groupby("sequence").cumcount()
        found.insert(0, "shard", shard["shard"].iloc[0])
        return found

    return pack


def pack_documents(documents: DataFrame, length: F.Column | None = None, cluster: F.Column | None = None, capacity: int = CAPACITY, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """One row for each piece of a document: ``shard``, ``sequence``, ``position``, ``doc_id``, ``first_token``, ``n_tokens``.

    ``length`` gives a document's tokens; without it, each UTF-8 byte is one,
    and so is the end of the text.  ``cluster`` names its duplicates; without it,
    equal texts are.  ``shard`` and ``sequence`` together name a sequence.  NULL
    text is empty; documents of length 0 or NULL have no piece.  A NULL source
    conflicts with nothing.  Repeated rows are packed as often as they occur.
    """
    cluster = F.xxhash64("text") if cluster is None else cluster
    return _packed(_items(documents, length, cluster.cast("string").alias("cluster"), shard_documents=shard_documents), capacity)


def _items(documents: DataFrame, length: F.Column | None, *more: F.Column, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """What packing needs of each document, without its text, and the columns ``more``."""
    length = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if length is None else length
    shards = documents.count() // shard_documents + 1
    return documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens"),
        *more,
    ).where("n_tokens > 0")


def _packed(items: DataFrame, capacity: int) -> DataFrame:
    items = items.select("shard", "doc_id", "source", F.coalesce("cluster", F.lit("")).alias("cluster"), "n_tokens")
    return items.groupBy("shard").applyInPandas(_pack_shard(capacity), "shard long, sequence long, doc_id long, first_token long, n_tokens long, position long")


def pack_distinct(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """As ``pack_documents``, with near copies as clusters: no sequence holds two of them."""
    items = _items(documents, None, row_key().alias("key"), F.xxhash64("text").alias("same_text"))
    # Texts without words link to nothing, but equal ones are still copies.
    near = text_classes(documents).where("n_links > 0").select("key", "class")
    return _packed(items.join(near, "key", "left").withColumn("cluster", F.coalesce("class", "same_text").cast("string")), capacity)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 8,192 bytes, near copies apart."""
    return pack_distinct(spark.read.parquet(f"{folder}/documents.parquet"))
