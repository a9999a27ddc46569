"""Removing passages that an earlier document already has, with prefix-partitioned suffix trees.

A suffix starts at every word of every document.  Suffixes are split into
groups of bounded size by a prefix of variable length: frequent first words are
extended by further words until few enough suffixes share the prefix.  In the
suffix tree of a group, the nodes ``window`` words deep are what counts: the
suffixes below one such node start with the same ``window`` words, and every
longer repeat passes through one for each of its starts.  So a node is held as
the 64-bit hash of its path, and its leaves are the equal hashes of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.text import Words, runs, slices, text_bytes, words

WINDOW = 13
GROUP_SUFFIXES = 1 << 20
WORD_CLASSES = 1 << 16

NODE_BYTES = 7

SUFFIXES = {"part": pa.int32(), "size": pa.int64(), "docs": pa.binary(), "starts": pa.binary(), "nodes": pa.binary(), "repeated": pa.binary()}
STARTS = {"shelf": pa.int64(), "size": pa.int64(), "docs": pa.binary(), "starts": pa.binary()}


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers that rise slowly, or repeat, in few bytes."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, size: int, kind: type) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind), dtype=kind)


def _edges(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)])


def _seen_before(node: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each leaf, whether its node has a leaf of a smaller document."""
    order = np.argsort(node)
    edge = _edges(node[order])
    seen = np.zeros(len(node), bool)
    if len(edge):
        seen[order] = doc[order] > np.repeat(np.minimum.reduceat(doc[order], edge), np.diff(np.append(edge, len(order))))
    return seen


def _read_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Words]:
    data, offsets = text_bytes(part.column("text"))
    return data, offsets, words(data, offsets)


def _word_counts(documents: DataFrame) -> np.ndarray:
    """Occurrences of all words by the class their hash falls in: ``WORD_CLASSES`` numbers, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_CLASSES, np.int64)
        for part in slices(batches):
            total += np.bincount((_read_words(part)[2].key % np.uint64(WORD_CLASSES)).astype(np.int64), minlength=WORD_CLASSES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(WORD_CLASSES)
    for word, n in documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def _groups(keys: np.ndarray, first: np.ndarray, rarity: np.ndarray, enough: float, parts: int, window: int) -> np.ndarray:
    """Group of each suffix: the hash of its shortest prefix that is rare enough for a group."""
    prefix, known = np.zeros(len(first), np.uint64), np.zeros(len(first))
    for i in range(window):
        open_ = known < enough
        key = keys[first + i]
        prefix = np.where(open_, prefix * np.uint64(0x9E3779B97F4A7C15) + key, prefix)
        known += np.where(open_, rarity[(key % np.uint64(WORD_CLASSES)).astype(np.int64)], 0)
    return ((prefix >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)


def _table_of(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows, strict=True) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(values, columns.values(), strict=True)], list(columns))


def earlier_starts(documents: DataFrame, window: int, parts: int, rarity: np.ndarray, enough: float) -> DataFrame:
    """The word numbers at which a window starts that also starts in a smaller ``doc_id``.

    They are packed by shelf, the remainder of ``doc_id`` divided by ``parts``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _read_words(part)[2]
            first, node = runs(found.key, found.row, window)
            row = found.row[first]
            start = (first - np.searchsorted(found.row, row)).astype(np.int32)
            doc = part.column("doc_id").to_numpy()[row]
            # Of the documents here that share a node only the smallest can be its first; the others are settled.
            repeated = _seen_before(node, doc)
            group = _groups(found.key, first, rarity, enough, parts, window)
            by = np.argsort(group, kind="stable")
            short = node.view(np.uint8).reshape(-1, 8)[:, :NODE_BYTES]
            rows = [
                (int(group[at[0]]), len(at), _squeezed(doc[at]), _squeezed(start[at]), short[at][~repeated[at]].tobytes(), np.packbits(repeated[at]).tobytes())
                for at in np.split(by, _edges(group[by])[1:])
                if len(at)
            ]
            yield _table_of(rows, SUFFIXES)

    def subtree(group: pa.Table) -> pa.Table:
        docs, starts, nodes, repeats = [], [], [], []
        for row in group.to_pylist():
            docs.append(_restored(row["docs"], row["size"], np.int64))
            starts.append(_restored(row["starts"], row["size"], np.int32))
            repeats.append(np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=row["size"]).astype(bool))
            nodes.append(np.frombuffer(row["nodes"], np.uint8).reshape(-1, NODE_BYTES))
        doc, start, repeated, short = map(np.concatenate, (docs, starts, repeats, nodes))
        node = np.zeros((len(short), 8), np.uint8)
        node[:, :NODE_BYTES] = short
        repeated[~repeated] = _seen_before(node.view(np.uint64).ravel(), doc[~repeated])
        doc, start = doc[repeated], start[repeated]
        shelf = doc % parts
        order = np.lexsort((start, doc, shelf))
        rows = [(int(shelf[at[0]]), len(at), _squeezed(doc[at]), _squeezed(start[at])) for at in np.split(order, _edges(shelf[order])[1:]) if len(at)]
        return pa.Table.from_batches([_table_of(rows, STARTS)])

    suffixes = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(split, "part int, size long, docs binary, starts binary, nodes binary, repeated binary")
    return suffixes.groupBy("part").applyInArrow(subtree, "shelf long, size long, docs binary, starts binary")


def drop_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if any run of ``window`` words around it also starts in a
    document with a smaller ``doc_id``.  Words are runs of bytes other than
    space and \\x09-\\x0D; a repeat inside one document stays.  NULL text has no
    words.  A row without a ``doc_id`` is neither compared nor changed.  A
    ``doc_id`` names one text: rows that repeat one are kept and are not
    compared with each other.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = _word_counts(documents)
    total = max(1.0, float(counts.sum()))
    # Odd, so that ids with an even step fall on all shelves.
    parts = int(total // GROUP_SUFFIXES) | 1
    rarity = -np.log2(np.maximum(counts, 1) / total)
    starts = earlier_starts(documents, window, parts, rarity, float(np.log2(max(1.0, total / GROUP_SUFFIXES))))

    def strip(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        found = [(_restored(r["docs"], r["size"], np.int64), _restored(r["starts"], r["size"], np.int32)) for r in repeats.to_pylist()]
        doc, start = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32))
        order = np.argsort(doc, kind="stable")
        doc, start = doc[order], start[order]
        batches = [_without(part, doc, start, window) for part in slices(texts.to_batches())]
        return pa.Table.from_batches(batches, KEPT)

    shelf = F.coalesce(F.pmod("doc_id", F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts)))
    texts = documents.withColumn("shelf", shelf)
    return texts.groupBy("shelf").cogroup(starts.groupBy("shelf")).applyInArrow(strip, "doc_id long, n_words long, n_removed long, kept string")


KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _without(part: pa.RecordBatch, doc: np.ndarray, start: np.ndarray, window: int) -> pa.RecordBatch:
    """The texts of a batch without the windows that start at ``start`` in the (sorted) ``doc``."""
    data, offsets, found = _read_words(part)
    text = data.tobytes()
    bounds = np.searchsorted(found.row, np.arange(part.num_rows + 1))
    n_removed, kept = [], []
    for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
        change = np.zeros(b - a + window + 1, np.int32)
        if doc_id is not None:
            at = start[np.searchsorted(doc, doc_id) : np.searchsorted(doc, doc_id, "right")]
            at = at[at < b - a]
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
        stays = np.cumsum(change)[: b - a] == 0
        n_removed.append(int(b - a - stays.sum()))
        kept.append(b" ".join([text[s:e] for s, e in zip(found.start[a:b][stays].tolist(), found.end[a:b][stays].tolist(), strict=True)]))
    return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], schema=KEPT)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier document has."""
    found = drop_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
