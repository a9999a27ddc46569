"""Log-probability of texts under prediction by partial matching (PPM).

The model is a trie of byte contexts with the bytes seen after each.  A byte is
predicted by the longest context known; if it was never seen there, the model
pays an escape (estimated from how many different bytes the context has seen)
and tries the context without its oldest byte, leaving out the bytes that the
longer context would have predicted.  Below the empty context all remaining
bytes are equally likely.  A text begins after a run of zero bytes and ends
with one.  A-Z are read as a-z.

The trie is held as sorted keys of ``ORDER + 1`` bytes.  If it is larger than a
block, it is split by the last two context bytes, and each block scores the
bytes that fall to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.language import learning_row
from agentlens.llm.tables import stored
from agentlens.llm.text import LOWER, counted, per_row, slices, text_bytes, words

ORDER = 5
BLOCK_GRAMS = 1 << 22
FREQUENT_SHARE = 1 << 21
TEXT_END = 1
SCORED_BYTES = 1 << 18
BYTE = np.uint64(8)

WORD_ROWS = "doc_id long, text_key long, word long, n long, texts long, n_tokens long, n_known long, base double, score double"


class Level(NamedTuple):
    """Contexts of one length: what predicting a byte or escaping costs there, as log10.

    A byte costs ``seen - total``, by its gram.  ``escape_after`` and ``left_after`` are for arrivals from this context at
    the next shorter one, where this context's bytes are left out.
    """

    grams: Index
    seen: np.ndarray
    total: np.ndarray
    contexts: Index
    escape: np.ndarray
    escape_after: np.ndarray
    left_after: np.ndarray


class Index:
    """Where each of some distinct keys stands, by open addressing in an array."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, (len(keys) * 3 // 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.slots = np.full(1 << bits, len(keys), np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.slots[at] == len(keys)
            self.slots[at[free]] = left[free]
            out = self.slots[at] != left
            left, at = left[out], (at[out] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or the number of keys where it is missing."""
        at = self._slot(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((self.keys[found] != keys) & (found < len(self)))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            found[open_] = self.slots[at[open_]]
            open_ = open_[(self.keys[found[open_]] != keys[open_]) & (found[open_] < len(self))]
        return found


def build_levels(grams: np.ndarray, counts: np.ndarray, order: int, pairs: tuple[np.ndarray, np.ndarray]) -> list[Level]:
    """The trie's levels from the longest contexts to the empty one, from counts of distinct ``order + 1``-byte keys.

    The keys may be those of one block.  A block has only part of what follows a single byte, so contexts of one byte and
    none, and what longer ones pass on to them, come from ``pairs``: the counts of two-byte keys in the whole trie.
    """
    tables = []
    for length in range(order, -1, -1):
        if length == 1:
            grams, counts = pairs
        grams, counts = counted(grams & np.uint64(2 ** (8 * (length + 1)) - 1), counts)
        # Keys begin with the oldest byte, so the grams of one context are neighbours.
        contexts, distinct = counted(grams >> BYTE)
        first = np.cumsum(distinct) - distinct
        tables.append((grams, counts, contexts, distinct, np.add.reduceat(counts, first) if len(first) else counts))
    levels = []
    for i, (grams, counts, contexts, distinct, total) in enumerate(tables):
        after = np.zeros(len(contexts)), np.zeros(len(contexts))
        if i < order:
            below, below_counts, shorter, shorter_distinct, shorter_total = tables[i + 1]
            short = np.uint64(2 ** (8 * (order - i)) - 1)
            taken = np.bincount(np.searchsorted(contexts, grams >> BYTE), below_counts[np.searchsorted(below, grams & short)], len(contexts))
            at = np.searchsorted(shorter, contexts & (short >> BYTE))
            new = shorter_distinct[at] - distinct
            left = np.log10(np.maximum(shorter_total[at] - taken + new, 1))
            after = np.where(new > 0, np.log10(np.maximum(new, 1)) - left, 0), left
        whole = np.log10(total + distinct)
        costs = np.log10(counts), np.repeat(whole, distinct), np.append(np.log10(distinct) - whole, 0), *(np.append(x, 0) for x in after)
        seen, total, *rest = (x.astype(np.float32) for x in costs)
        levels.append(Level(Index(grams), seen, total, Index(contexts), *rest))
    return levels


def byte_keys(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and for its end: the ``order`` bytes before it and itself as one key, and its row."""
    rows = len(offsets) - 1
    ends = offsets[1:] + np.arange(rows)
    stream = np.zeros(len(data) + rows, np.uint8)
    is_text = np.ones(len(stream), bool)
    is_text[ends] = False
    stream[is_text] = LOWER[data]
    row = np.repeat(np.arange(rows), np.diff(offsets) + 1)
    since = np.arange(len(stream)) - (offsets[:-1] + np.arange(rows))[row]
    keys = stream.astype(np.uint64)
    for back in range(1, order + 1):
        keys[back:] |= np.where(since[back:] >= back, stream[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return keys, row


def log_probabilities(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of each key's last byte after the bytes before it."""
    order = len(levels) - 1
    score = np.zeros(len(keys))
    open_ = np.arange(len(keys))
    longer = np.full(len(keys), -1)
    for i, level in enumerate(levels):
        key = keys[open_] & np.uint64(2 ** (8 * (order - i + 1)) - 1)
        gram = level.grams.find(key)
        hit = gram < len(level.seen)
        found, came = open_[hit], longer[open_[hit]]
        score[found] += level.seen[gram[hit]]
        score[found] -= np.where(came < 0, level.total[gram[hit]], levels[i - 1].left_after[came])
        open_ = open_[~hit]
        came, context = longer[open_], level.contexts.find(key[~hit] >> BYTE)
        known = context < len(level.contexts)
        escape = np.where(came < 0, level.escape[context], levels[i - 1].escape_after[came])
        score[open_] += np.where(known, escape, 0)
        longer[open_] = np.where(known, context, -1)
    if len(open_):
        score[open_] -= np.log10(max(1, 256 - len(levels[-1].seen)))
    return score


def _tally(parts: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """How often each key occurs in all parts, as one batch."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in parts:
        more, n = counted(part)
        keys, counts = counted(np.append(keys, more), np.append(counts, n))
    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], [name, "n"])


def gram_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each run of ``order + 1`` bytes occurs in all texts, as ``gram`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tally((byte_keys(*text_bytes(part.column("text")), order)[0] for part in slices(batches, limit=SCORED_BYTES)), "gram")

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _arrays(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = frame.toArrow()
    return table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every word, and of the end of every text."""
    found, rows = words(LOWER[data], offsets), len(offsets) - 1
    return np.append(found.row, np.arange(rows)), np.append(found.key, np.full(rows, TEXT_END, np.uint64))


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each word of all texts, and of the end of a text, as ``word`` (its hash) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tally((_tokens(*text_bytes(part.column("text")))[1] for part in slices(batches, limit=SCORED_BYTES)), "word")

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(documents: DataFrame, training: DataFrame, order: int = ORDER, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under PPM learned from
    all ``training`` texts.  ``base_score`` is the smoothed unigram score of its
    tokens (words and one end): the sum of log10((c + 0.5) / (N + 0.5 (V + 1))).
    NULL text is empty: one token, its end.  Rows that repeat both ``doc_id`` and
    text give one row.  With nothing to learn from, every byte is as likely as
    any other.
    """
    store = stored(word_counts(training))
    tokens, vocabulary = store.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most FREQUENT_SHARE words can each be more than that share of all tokens, so this part has a fixed bound.
    frequent_words, frequent_counts = _arrays(store.where(F.col("n") > tokens / FREQUENT_SHARE))
    rare = store.where(F.col("n") <= tokens / FREQUENT_SHARE).withColumnRenamed("n", "count")
    frequent = np.append(np.log10(frequent_counts + 0.5), 0)

    grams = stored(gram_counts(training, order))
    blocks = grams.count() // block_grams + 1
    pair = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    shared = _arrays(grams.groupBy(F.col("gram").bitwiseAND(0xFFFF)).agg(F.sum("n")))
    rows = None
    for block in range(blocks):
        trie = build_levels(*_arrays(grams.where(pair % blocks == block)), order, shared)
        common = None if block else Index(frequent_words)

        def score(batches: Iterator[pa.RecordBatch], trie=trie, common=common, block=block) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, limit=SCORED_BYTES):
                data, offsets = text_bytes(part.column("text"))
                keys, row = byte_keys(data, offsets, order)
                if blocks > 1:
                    own = (keys >> BYTE & np.uint64(0xFFFF)) % np.uint64(blocks) == block
                    keys, row = keys[own], row[own]
                ppm = per_row(log_probabilities(keys, trie), row, part.num_rows)
                ids, text_keys = part.column("doc_id").to_numpy(zero_copy_only=False), part.column("text_key").to_numpy()
                zero = np.zeros(part.num_rows, np.int64)
                n_tokens, n_known, base, texts = zero, zero, zero.astype(float), zero
                rare_row, rare_word = zero[:0], zero[:0]
                if common:
                    row, word = _tokens(data, offsets)
                    at = common.find(word)
                    hit = at < len(frequent) - 1
                    n_tokens, n_known, texts = np.bincount(row, minlength=part.num_rows), np.bincount(row[hit], minlength=part.num_rows), zero + 1
                    base = per_row(frequent[at[hit]], row[hit], part.num_rows)
                    rare_row, rare_word = row[~hit], word[~hit].view(np.int64)
                # A row for each text, under a word of its own, and one for each word still to be looked up.
                more = np.zeros(len(rare_row), np.int64)
                columns = [np.append(ids, ids[rare_row]), np.append(text_keys, text_keys[rare_row]), np.append(text_keys, rare_word), np.append(zero, more + 1)]
                columns += [np.append(x, more.astype(x.dtype)) for x in (texts, n_tokens, n_known, base, ppm)]
                yield pa.RecordBatch.from_arrays([pa.array(x, from_pandas=True) for x in columns[:1]] + [pa.array(x) for x in columns[1:]], WORD_ROWS.replace(" long", "").replace(" double", "").split(", "))

        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text", "doc_id").alias("text_key"))
        part = texts.mapInArrow(score, WORD_ROWS)
        rows = part if rows is None else rows.unionAll(part)

    count, n = F.coalesce("count", F.lit(0)), F.col("n")
    copies = F.greatest(F.sum("texts"), F.lit(1))
    smoothing = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    sums = rows.join(rare, "word", "left").groupBy("doc_id", "text_key").agg(
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        ((F.sum("n_known") + F.sum(F.when(count > 0, n).otherwise(0))) / copies).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        ((F.sum("base") + F.sum(n * F.log10(count + 0.5))) / copies).alias("base_score"),
        (F.sum("score") / copies).alias("score"),
    )
    return sums.withColumn("base_score", F.col("base_score") - F.col("n_tokens") * smoothing).drop("text_key")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of them; the rest is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scores = score_texts(documents, documents.where(learning_row(5)))
    return scores.select("doc_id", (~learning_row(5)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
