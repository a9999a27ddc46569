"""Removing long byte strings that occur more than once, by prefix-free parsing.

A rolling hash picks trigger positions, and the triggers cut a text into
phrases.  Where a string of ``length`` bytes starts, its first bytes alone decide
its trigger: the smallest rolling hash among them.  Starts with the same trigger
form a phrase, so equal strings are cut alike wherever they stand.

Two starts are neighbours in the order of all suffixes, with ``length`` bytes in
common, exactly if what is left of their phrases and the parse that follows
agree.  That is decided from the coarse to the fine:

1.  If the bytes that follow a phrase's trigger occur once, no start of the
    phrase is repeated.
2.  If the whole phrase, with all strings that start in it, occurs again, every
    start is.  Of such equal phrases one goes on, for all.
3.  The phrases left, mostly the edges of a repeated passage, are cut into blocks
    at fixed distances from the trigger, which are compared in the same way, and
    the blocks left into single starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.similarity import row_key
from agentlens.llm.tables import join_counted, stored
from agentlens.llm.text import hash_of, running_hash, slices, text_bytes

LENGTH = 200
ROLLING = 8
BLOCK_STARTS = 10

RUNS = "doc long, first int, size int, ahead int, core long, whole long, copies long"


def phrases(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and trigger of every phrase of the rows that ``text_bytes`` gave."""
    reach = length * 3 // 4
    fits = np.zeros(len(data), bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        fits[begin : max(begin, end - length + 1)] = True
    starts = np.flatnonzero(fits)
    if not len(starts):
        return starts, starts, starts
    at = np.arange(len(data) - ROLLING + 1)
    least = (hash_of(running_hash(data), at, at + ROLLING) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.flatnonzero(np.r_[True, (np.diff(trigger) != 0) | (np.diff(starts) > 1)])
    return starts[edges], np.diff(np.r_[edges, len(starts)]), trigger[edges]


def _runs(part: pa.RecordBatch, offsets: np.ndarray, row: np.ndarray, first: np.ndarray, size: np.ndarray, trigger: np.ndarray, core: np.ndarray, whole: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
    small = [pa.array(x.astype(np.int32)) for x in (first - offsets[row], size, trigger - first)]
    columns = [part.column("doc").take(pa.array(row)), *small, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(copies)]
    return pa.RecordBatch.from_arrays(columns, ["doc", "first", "size", "ahead", "core", "whole", "copies"])


def _parse(length: int):
    """Each phrase with a hash of what follows its trigger and a hash of all strings that start in it."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            first, size, trigger = phrases(data, offsets, length)
            total = running_hash(data)
            row = np.searchsorted(offsets, first, "right") - 1
            core, whole = hash_of(total, trigger, trigger + length // 4), hash_of(total, first, first + size - 1 + length)
            yield _runs(part, offsets, row, first, size, trigger, core, whole, np.ones(len(row), np.int64))

    return parse


def _entries(part: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first start in the slice and number of starts of the runs listed beside the texts."""
    runs = part.column("runs")
    row = np.repeat(np.arange(part.num_rows), runs.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
    flat = runs.flatten()
    return row, flat.field("first").to_numpy(zero_copy_only=False) + offsets[row], flat.field("size").to_numpy(zero_copy_only=False)


def _cut(length: int, block: int):
    """The listed runs cut into blocks of up to ``block`` starts, with a hash of what all strings of a block share and one of all of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            row, first, size = _entries(part, offsets)
            listed = part.column("runs").flatten()
            ahead, copies = (listed.field(x).to_numpy(zero_copy_only=False) for x in ("ahead", "copies"))
            trigger = first + ahead
            # Distances to the trigger decide the blocks, so that equal strings fall into equal ones.
            far, near = ahead // block, (ahead - size + 1) // block
            run = np.repeat(np.arange(len(row)), far - near + 1)
            number = far[run] - (np.arange(len(run)) - np.repeat(np.r_[0, np.cumsum(far - near + 1)[:-1]], far - near + 1))
            last_of_block = trigger[run] - number * block
            begin = np.maximum(first[run], last_of_block - block + 1)
            end = np.minimum(first[run] + size[run] - 1, last_of_block)
            total = running_hash(data)
            core, whole = hash_of(total, last_of_block, last_of_block - block + 1 + length), hash_of(total, begin, end + length)
            yield _runs(part, offsets, row[run], begin, end - begin + 1, trigger[run], core, whole, copies[run])

    return cut


def _strip(length: int):
    """The texts without the strings that start in the listed runs."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            _, first, size = _entries(part, offsets)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, first, 1)
            np.add.at(change, first + size - 1 + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            left = np.r_[0, np.cumsum(~gone)]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edge = offsets[:-1][offsets[:-1] < len(data)]
            begins[edge] = gone[edge]
            spans = np.r_[0, np.cumsum(begins)]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(left[offsets]), pa.py_buffer(data[~gone].tobytes())])
            sizes = np.diff(offsets)
            columns = [part.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(left[offsets])), pa.array(np.diff(spans[offsets])), kept.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return strip


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs that occur again as a whole, and those that may hold both repeated and other starts."""
    runs = stored(runs)
    cores = stored(runs.groupBy("core").agg(F.count("*").alias("n"), F.sum("copies").alias("all")).where("all > 1").drop("all"))
    live = stored(join_counted(runs, cores, "core").drop("n"))
    same = stored(live.groupBy("core", "whole").agg(F.count("*").alias("n"), F.sum("copies").alias("copies"), F.min(F.struct("doc", "first", "size", "ahead")).alias("one")))
    again = same.where("copies > 1").groupBy("whole").agg(F.sum("n").alias("n"))
    settled = join_counted(live.select("doc", "first", "size", "whole"), again, "whole").select("doc", "first", "size")
    several = same.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    return settled, join_counted(same.select("core", "one.*", "copies"), stored(several), "core").select("doc", "first", "size", "ahead", "copies")


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Runs of starts (``doc``, ``first``, ``size``) whose strings of ``length`` bytes occur more than once; ``texts`` holds ``doc`` and ``text``."""
    found, left = _settle(texts.mapInArrow(_parse(length), RUNS))
    for block in (BLOCK_STARTS, 1):
        listed = left.groupBy("doc").agg(F.collect_list(F.struct("first", "size", "ahead", "copies")).alias("runs"))
        settled, left = _settle(texts.join(listed, "doc").mapInArrow(_cut(length, block), RUNS))
        found = found.unionByName(settled)
    return found


def drop_long_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes left.

    A byte goes if any string of ``length`` bytes around it also starts
    elsewhere, in the same document or another; ``n_spans`` counts the runs
    removed.  NULL text is empty.  Rows that repeat a document are copies of each
    other, with or without a ``doc_id``.
    """
    texts = documents.select("doc_id", "text", row_key().alias("doc"))
    runs = repeated_starts(texts.select("doc", "text"), length).groupBy("doc").agg(F.collect_list(F.struct("first", "size")).alias("runs"))
    return texts.join(runs, "doc", "left").mapInArrow(_strip(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes or more that occur twice."""
    found = drop_long_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
