"""Similarity join of documents on the Jaccard similarity of their word n-grams, with Bayesian pruning.

1.  Documents with the same set of n-grams are copies; one stands for all.
2.  Documents that agree on all MinHash values of a band are candidates.
3.  Inside a bucket, pairs are compared on more and more MinHash values and
    dropped once the posterior probability that their similarity reaches the
    threshold falls below a tolerance.  No text is needed for that.
4.  The remaining pairs are verified exactly on their n-grams.  Only texts that
    have such a pair are sent, each to the first bucket that the pair shares.

Pairs never leave the task that compares them: it reports, per document, how
many partners it has and the group it belongs to.  Small buckets share a task;
large ones are dealt out in blocks, and each pair of blocks is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.components import connected_components
from agentlens.llm.tables import join_counted, stored
from agentlens.llm.text import SMALL_SLICE_BYTES, mixed, runs, slices, text_bytes, words

NGRAM = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 25, 5
STEP = 25
TOLERANCE = 1e-4
BLOCK_DOCUMENTS = 512
SKETCHES_PER_TASK, TEXTS_PER_TASK = 4096, 1024
PAIRS_AT_ONCE = 1 << 16

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def ngrams(column: pa.Array, size: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word n-gram; a shorter text has one, all its words."""
    found = words(*text_bytes(column))
    first, key = runs(found.key, found.row, size)
    rows, keys = [found.row[first]], [key]
    count = np.bincount(found.row, minlength=len(column))
    for short in range(1, size):
        first, key = runs(found.key, found.row, short)
        whole = count[found.row[first]] == short
        rows.append(found.row[first][whole])
        keys.append(key[whole])
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(row, kind="stable")
    return row[order], key[order]


def _sliced_ngrams(documents: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``ngrams`` of a whole table, with working memory for one slice of its texts at a time."""
    begin, rows, keys = 0, [], []
    for part in slices(documents.to_batches(), limit=SMALL_SLICE_BYTES):
        row, key = ngrams(part.column("text"), size)
        rows.append(row + begin)
        keys.append(key)
        begin += part.num_rows
    return np.concatenate(rows), np.concatenate(keys)


def min_hashes(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of the rows whose n-grams begin at ``first``, one row each."""
    short = (keys >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), len(_FACTORS)), np.uint32)
    step = max(1, min(len(_FACTORS), 500_000 // max(1, len(short))))
    for i in range(0, len(_FACTORS), step):
        out[:, i : i + step] = np.minimum.reduceat(short[:, None] * _FACTORS[i : i + step] + _SHIFTS[i : i + step], first, axis=0)
    return out


def least_matches(threshold: float, tolerance: float, compared: int) -> int:
    """Fewest agreeing values of ``compared`` that leave the threshold likely enough, from a uniform prior."""
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    """Per document with words: the hash of its n-gram set, its band keys and the low 16 bits of its MinHash values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            row, key = ngrams(part.column("text"), size)
            order = np.lexsort((key, row))
            row, key = row[order], key[order]
            new = np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])][: len(row)]
            row, key = row[new], key[new]
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][: len(row)])
            if not len(first):
                continue
            values = min_hashes(key, first).astype(np.uint16)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(first), 1))
            for i in range(BAND_ROWS):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND_ROWS])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
            ids = part.column("doc_id").take(pa.array(row[first]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.add.reduceat(mixed(key), first).view(np.int64)), lists, pa.array([x.tobytes() for x in values], pa.binary())],
                ["doc_id", "set_key", "bands", "values"],
            )

    return documents.mapInArrow(sketch, "doc_id long, set_key long, bands array<long>, values binary")


def _likely_pairs(group: pa.Table, needed: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may reach the threshold, where they first share a bucket; equal buckets and blocks stand together."""
    band, bucket, side, low, high = (group.column(x).to_numpy() for x in ("band", "bucket", "side", "low", "high"))
    values = np.frombuffer(b"".join(group.column("values").to_pylist()), np.uint16).reshape(len(band), -1)
    begins = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    later = np.repeat(np.append(begins[1:], len(band)), np.diff(np.append(begins, len(band)))) - np.arange(len(band)) - 1
    before = np.append(0, np.cumsum(later))
    start = 0
    while start < len(band):
        end = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS_AT_ONCE, "right")) - 1)
        a = np.repeat(np.arange(start, end), later[start:end])
        b = a + 1 + np.arange(len(a)) - (before[a] - before[start])
        start = end
        wanted = (low[a] == high[a]) | (side[a] != side[b])
        a, b = a[wanted], b[wanted]
        agreed = np.zeros(len(a), np.int64)
        for n, least in needed.items():
            agreed += (values[a, n - STEP : n] == values[b, n - STEP : n]).sum(axis=1)
            likely = agreed >= least
            a, b, agreed = a[likely], b[likely], agreed[likely]
        shared = (values[a] == values[b]).reshape(len(a), BANDS, BAND_ROWS).all(axis=2)
        here = shared.argmax(axis=1) == band[a]
        yield a[here], b[here]


def _sift(needed: dict[int, int]):
    """Keeps the documents of each bucket that may have a partner there."""

    def sift(group: pa.Table) -> pa.Table:
        group = group.drop_columns(["task"]).sort_by([(x, "ascending") for x in ("bucket", "low", "high")])
        some = np.zeros(len(group), bool)
        for a, b in _likely_pairs(group, needed):
            some[a] = some[b] = True
        return group.filter(pa.array(some))

    return sift


def _partners(threshold: float, needed: dict[int, int], size: int):
    """Verifies the likely pairs of some buckets on their texts."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([(x, "ascending") for x in ("bucket", "low", "high")])
        ids, copies = (group.column(x).to_numpy() for x in ("doc_id", "copies"))
        row, key = _sliced_ngrams(group, size)
        sets = [np.unique(x) for x in np.split(key, np.searchsorted(row, np.arange(1, len(ids))))]
        links = np.zeros(len(ids), np.int64)
        linked = []
        for a, b in _likely_pairs(group, needed):
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                total = len(sets[i]) + len(sets[j])
                shared = total - len(np.unique(np.concatenate([sets[i], sets[j]])))
                if shared >= threshold * (total - shared):
                    links[i] += copies[j]
                    links[j] += copies[i]
                    linked.append((i, j))
        order = np.argsort(ids)
        label = np.argsort(order)
        while linked:
            before = label.copy()
            x, y = np.array(linked).T
            np.minimum.at(label, x, label[y])
            np.minimum.at(label, y, label[x])
            if (before == label).all():
                break
        some = links > 0
        return pa.table({"doc_id": ids[some], "root": ids[order[label[some]]], "links": links[some]})

    return compare


def _linked(firsts: DataFrame, texts: DataFrame, threshold: float, size: int) -> DataFrame:
    """Partners of documents with different n-gram sets: ``doc_id``, ``root`` (one it is connected with) and ``links``, in several rows each."""
    needed = {n: least_matches(threshold, TOLERANCE, n) for n in range(STEP, len(_FACTORS) + 1, STEP)}
    bands = firsts.select("doc_id", "copies", F.posexplode("bands").alias("band", "bucket"))
    buckets = stored(bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int")
    rows = buckets.agg(F.sum(F.col("size") * blocks)).first()[0] or 0
    task = lambda rows, limit: F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(rows // limit + 1)).alias("task")
    dealt = (
        bands.join(buckets, "bucket")
        .select("*", F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("doc_id", "copies", "band", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    sketched = dealt.join(firsts.select("doc_id", "values"), "doc_id").select("*", task(rows, SKETCHES_PER_TASK))
    likely = stored(sketched.groupBy("task").applyInArrow(_sift(needed), sketched.drop("task").schema))
    # Spark knows the size of a stored list of ids, and moves all texts only if the list is long.
    wanted = texts.join(stored(likely.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    with_text = likely.join(wanted, "doc_id").select("*", task(likely.count(), TEXTS_PER_TASK))
    return stored(with_text.groupBy("task").applyInArrow(_partners(threshold, needed, size), "doc_id long, root long, links long"))


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, size: int = NGRAM) -> DataFrame:
    """Per row: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents whose n-gram sets have a
    Jaccard similarity of ``threshold`` or more; ``class_id`` is the smallest
    ``doc_id`` among all documents connected by such links, itself included.  A
    text without words (NULL too) links to nothing.  ``doc_id`` must name one
    text; rows that repeat one count as copies of each other.  A pair right at
    the threshold is found with a probability of 0.9999.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(_sketches(texts, size).withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row")))
    sets = stored(sketches.groupBy("set_key").agg(first.alias("first"), F.count("*").alias("n")).select("set_key", "first.*", "n"))
    firsts = sketches.drop("set_key", "doc_id").join(sets.select("row", "doc_id", F.col("n").alias("copies")), "row")
    found = _linked(firsts, texts, threshold, size)
    roots = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "doc_id")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = sets.join(links, "doc_id", "left").join(roots, "doc_id", "left")
    known = stored(known.select("set_key", "n", F.coalesce("root", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    classes = join_counted(sketches.select("doc_id", "set_key"), known, "set_key").select("doc_id", "class_id", "n_links").distinct()
    return texts.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def row_key() -> F.Column:
    """One number for each pair of ``doc_id`` and text, also where either is NULL."""
    return F.xxhash64("doc_id", "text")


def text_classes(documents: DataFrame) -> DataFrame:
    """Per ``row_key`` of ``documents``, stored: ``key``, ``class``, ``n_links`` and ``n_rows``.

    As in ``similar_documents``, but ids may be NULL or name several texts.
    ``class`` is the same for all keys connected by links, ``n_rows`` how many rows
    have the key.
    """
    found = similar_documents(documents.select(row_key().alias("doc_id"), "text"))
    return stored(found.groupBy(F.col("doc_id").alias("key")).agg(F.min("class_id").alias("class"), F.max("n_links").alias("n_links"), F.count("*").alias("n_rows")))


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of partners of every document, at 5 words and a similarity of 0.8."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
