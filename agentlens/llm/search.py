"""Ranked lexical search: the best documents for each of many queries, with geometric blocks.

Documents are dealt over shards of bounded size and every shard answers all
queries; the best answers of all shards are then ranked together.  In a shard,
the posting list of a term is cut into blocks of documents that resemble each
other.  A block's summary holds, for every term of its documents, the largest
impact that any of them gives it.  A query's score against the summary is
therefore at least the score of every document in the block, and the block is
skipped exactly if that bound is below the query's worst answer so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.tables import stored
from agentlens.llm.text import LOWER, counted, slices, text_bytes, words

TOP = 10
SHARD_DOCUMENTS = 4096
QUERY_BLOCK = 1024
CLUSTERS = 32
BLOCK_DOCUMENTS = 64
TERM_CLASSES = 1 << 20

ASCII = np.arange(256)
NO_TERM = (ASCII < 0x80) & ~np.isin(ASCII, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Lists that begin at ``first``; the last entry of ``first`` is the end."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def term_counts(texts: DataFrame, name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Per text with a term: ``name``, ``n_terms``, and the hashes of its ``terms`` with their ``times``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z made
    small.  ``wanted`` tells which remainders of the hash to keep; ``n_terms`` counts all terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            found = words(LOWER[data], offsets, NO_TERM)
            n_terms = np.bincount(found.row, minlength=part.num_rows)
            row, key = found.row, found.key
            if wanted is not None:
                keep = wanted[(key % np.uint64(TERM_CLASSES)).astype(np.int64)]
                row, key = row[keep], key[keep]
            key = key.view(np.int64)
            order = np.lexsort((key, row))
            row, key = row[order], key[order]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])][: len(row)])
            times = np.diff(np.r_[new, len(row)]).astype(np.int32)
            rows = np.flatnonzero(n_terms)
            first = np.searchsorted(row[new], np.r_[rows, part.num_rows])
            ids = part.column(name).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(n_terms[rows]), _lists(key[new], first), _lists(times, first)], [name, "n_terms", "terms", "times"])

    return texts.select(name, "text").mapInArrow(count, f"{name} long, n_terms long, terms array<long>, times array<int>")


def _classes(queries: DataFrame) -> np.ndarray:
    """Which of the ``TERM_CLASSES`` remainders the hashes of the queries' terms have: a filter of fixed size."""
    seen = queries.select(F.explode("terms").alias("term")).select(F.expr(f"mod(mod(term, {TERM_CLASSES}) + {TERM_CLASSES}, {TERM_CLASSES})").alias("class")).distinct().toArrow()
    wanted = np.zeros(TERM_CLASSES, bool)
    wanted[seen["class"].to_numpy()] = True
    return wanted


def _document_counts(vectors: DataFrame) -> DataFrame:
    """Each term with the number of documents that hold it, ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, n = counted(batch.column("terms").flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])

    return vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def _entries(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all entries of lists that begin at ``first`` and hold ``size`` entries."""
    return np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())


class Shard:
    """The documents of one shard: their terms' impacts, and blocks of each posting list that a query opens."""

    def __init__(self, terms: np.ndarray, first: np.ndarray, impacts: np.ndarray):
        self.first, self.size, self.impact = first[:-1], np.diff(first), impacts
        self.vocabulary, self.term = np.unique(terms, return_inverse=True)
        self.doc = np.repeat(np.arange(len(self.size)), self.size)
        self.by_term = np.argsort(self.term, kind="stable")
        self.list_first = np.searchsorted(self.term[self.by_term], np.arange(len(self.vocabulary) + 1))
        self.most = np.maximum.reduceat(impacts[self.by_term], self.list_first[:-1])
        self.cluster = self._clusters()
        self.opened: dict[int, tuple[np.ndarray, ...]] = {}

    def _clusters(self) -> np.ndarray:
        """For each document, which of some evenly spread documents it resembles most."""
        best, cluster = np.full(len(self.size), -1.0), np.zeros(len(self.size), np.int64)
        share = self.impact / np.diff(self.list_first)[self.term]
        for number, model in enumerate(range(0, len(self.size), max(1, len(self.size) // CLUSTERS))):
            own = slice(self.first[model], self.first[model] + self.size[model])
            weights = np.zeros(len(self.vocabulary))
            weights[self.term[own]] = share[own] / np.linalg.norm(share[own])
            likeness = np.add.reduceat(share * weights[self.term], self.first)
            closer = likeness > best
            best[closer], cluster[closer] = likeness[closer], number
        return cluster

    def blocks(self, term: int) -> tuple[np.ndarray, ...]:
        """The term's documents by block, where blocks begin, and the summaries: where each begins, its terms, their largest impacts."""
        if term not in self.opened:
            docs = self.doc[self.by_term[self.list_first[term] : self.list_first[term + 1]]]
            docs = docs[np.argsort(self.cluster[docs], kind="stable")]
            edges = np.flatnonzero(np.diff(self.cluster[docs], prepend=-1))
            begins = np.union1d(edges, np.arange(0, len(docs), BLOCK_DOCUMENTS))
            block = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(docs)]))
            size = self.size[docs]
            at = _entries(self.first[docs], size)
            place = np.repeat(block, size) * len(self.vocabulary) + self.term[at]
            order = np.argsort(place, kind="stable")
            edges = np.flatnonzero(np.diff(place[order], prepend=-1))
            in_block, terms = np.divmod(place[order][edges], len(self.vocabulary))
            self.opened[term] = docs, np.r_[begins, len(docs)], np.searchsorted(in_block, np.arange(len(begins))), terms, np.maximum.reduceat(self.impact[at][order], edges)
        return self.opened[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``top`` largest scores above 0 (of equals the smallest ``ids``), and their scores."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms
        at, weights = at[known], weights[known]
        limit = weights * self.most[at]
        order = np.argsort(-limit, kind="stable")
        weight = np.zeros(len(self.vocabulary), np.int64)
        weight[at] = weights
        # Documents with an earlier term are dealt with, so the bounds of a list count only its own term and later ones.
        left = weight.copy()
        docs, scores, scored, worst = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self.size), bool), 1
        for term, most in zip(at[order], np.cumsum(limit[order][::-1])[::-1], strict=True):
            if most < worst:
                break
            listed, begins, summary, summary_terms, impacts = self.blocks(term)
            bounds = np.add.reduceat(impacts * left[summary_terms], summary)
            left[term] = 0
            blocks, step = np.argsort(-bounds, kind="stable"), 4
            while len(blocks) and bounds[blocks[0]] >= worst:
                now, blocks, step = blocks[:step], blocks[step:], step * 4
                now = now[bounds[now] >= worst]
                new = listed[_entries(begins[now], begins[now + 1] - begins[now])]
                new = new[~scored[new]]
                if not len(new):
                    continue
                scored[new] = True
                size = self.size[new]
                entries = _entries(self.first[new], size)
                sums = np.add.reduceat(self.impact[entries] * weight[self.term[entries]], np.r_[0, np.cumsum(size)[:-1]])
                docs, scores = np.r_[docs, new[sums >= worst]], np.r_[scores, sums[sums >= worst]]
                ranked = np.lexsort((ids[docs], -scores))[:top]
                docs, scores = docs[ranked], scores[ranked]
                worst = int(scores[-1]) if len(docs) == top else 1
        return docs, scores


ANSWERS = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _answer(top: int):
    def answer(documents: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(documents) or not len(queries):
            return ANSWERS.empty_table()
        documents = documents.combine_chunks()
        terms, times = documents["terms"].combine_chunks(), documents["times"].combine_chunks()
        first = np.r_[0, np.cumsum(terms.value_lengths().to_numpy())]
        times = times.flatten().to_numpy().astype(np.int64)
        length = np.repeat(documents["m"].to_numpy(), np.diff(first))
        shard = Shard(terms.flatten().to_numpy(), first, (1_000_000_000 * times) // (1000 * times + 8 * length))
        # Rows without an id come last among equals.
        ids = documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        found = [ANSWERS.empty_table()]
        for query in queries.to_pylist():
            docs, scores = shard.best(np.array(query["terms"]), np.array(query["weights"]), ids, top)
            found.append(pa.table([pa.array(np.full(len(docs), query["query"])), documents["doc_id"].take(pa.array(docs)), pa.array(scores)], schema=ANSWERS))
        return pa.concat_tables(found)

    return answer


def search_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document's score sums, over the terms of the item's text (repeats
    included), a weight that falls with the number of documents holding the term,
    times an impact that rises with its repeats in the document and falls with
    the document's length.  Only scores above 0 count; equals are ranked by
    ``doc_id``, rows without one last.  NULL and empty texts have no terms.  An
    item with the same id and text twice is ranked once; different texts of one
    id are ranked each.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("query")).dropDuplicates(["query"])
    queries = stored(term_counts(items, "query"))
    vectors = stored(term_counts(documents, "doc_id", _classes(queries)))
    total = vectors.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    weight = F.floor(1000 * F.log((2 * F.lit(total.docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = (
        queries.select("query", F.explode(F.arrays_zip("terms", "times")).alias("t"))
        .select("query", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))
        .join(_document_counts(vectors), "term")
        .groupBy("query")
        .agg(F.collect_list(F.struct("term", (F.col("times") * weight).alias("weight"))).alias("t"))
        .select("query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    )
    shards = total.docs // SHARD_DOCUMENTS + 1
    blocks = queries.count() // QUERY_BLOCK + 1
    in_shards = vectors.where(F.size("terms") > 0).select(
        "doc_id",
        "terms",
        "times",
        F.expr(f"25 + (75 * n_terms * {total.docs}) div {max(1, total.terms)}").alias("m"),
        F.pmod(F.xxhash64("doc_id", "terms"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    asked = weighted.select("*", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = in_shards.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_answer(top), "query long, doc_id long, score long")
    ranked = found.selectExpr("*", "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id ASC NULLS LAST) AS rank").where(F.col("rank") <= top)
    return ranked.join(items.select("query", "item_id"), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
