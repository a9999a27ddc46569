"""Grouping spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the counts of a word's letters
by two at most: one count rises by one, or one falls, or both.  So words are
points in a space with one axis per letter, and a word's neighbours lie in a
small box around it.  There is one tree for each word length; it is searched
with the words of that length and those one letter shorter.  Pairs with near
enough counts are then compared letter by letter.

The top of each tree is grown from a bounded sample of the words and cuts the
space into cells of bounded size.  Every word goes to the one cell that holds
it, and as a question to each cell that its box touches; a task then grows the
rest of the tree for its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.tables import stored
from agentlens.llm.text import LOWER, crc32_of_runs, slices, text_bytes, words

IS_LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3])
AXES = 32
SAMPLE_WORDS = 50_000
CELL_WORDS = 20_000
LEAF_WORDS = 32
PAIRS_AT_ONCE = 1 << 18
PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


class Node(NamedTuple):
    """A box of the tree; ``points`` numbers what a leaf holds, ``halves`` are the boxes below any other node."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    halves: tuple[Node, ...]


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in words of one length, given as code points; letters 32 apart share an axis."""
    words, length = letters.shape
    at = np.arange(words)[:, None] * AXES + letters % AXES
    return np.bincount(at.ravel(), minlength=words * AXES).reshape(words, AXES).astype(np.min_scalar_type(-length - 2))


def grow(counts: np.ndarray, points: np.ndarray, leaf: float, cell: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """A k-d tree, halved along the axis with the largest variance until at most ``leaf`` points are left.

    Boxes fit their points, or with ``cell`` fill that box without gaps.
    """
    own = counts[points]
    low, high = cell or (own.min(axis=0), own.max(axis=0))
    axis = int(own.var(axis=0).argmax())
    values = own[:, axis]
    if len(points) <= leaf or values.min() == values.max():
        return Node(low, high, points, ())
    cut = min(int(np.median(values)), int(values.max()) - 1)
    cells: tuple = (None, None)
    if cell:
        below, above = high.copy(), low.copy()
        below[axis], above[axis] = cut, cut + 1
        cells = (low, below), (above, high)
    halves = grow(counts, points[values <= cut], leaf, cells[0]), grow(counts, points[values > cut], leaf, cells[1])
    return Node(low, high, points[:0], halves)


def search(node: Node, counts: np.ndarray, asking: np.ndarray, more: int, fewer: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves, each with the ``asking`` words whose neighbours it may hold: ``more`` letters added and ``fewer`` taken away."""
    own = counts[asking]
    near = np.maximum(node.low - own, 0).sum(axis=1, dtype=own.dtype) <= more
    near &= np.maximum(own - node.high, 0).sum(axis=1, dtype=own.dtype) <= fewer
    asking = asking[near]
    if not len(asking):
        return
    if not node.halves:
        yield node, asking
    for half in node.halves:
        yield from search(half, counts, asking, more, fewer)


def _by_length(words: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length among the words: the length, the rows of such words, and their code points."""
    column = words.column("word")
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else pc.utf8_length(column).to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        own = np.array(column.take(pa.array(rows)).to_pylist(), dtype=f"U{length}")
        yield length, rows, own.view(np.uint32).reshape(len(rows), length)


def one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word becomes the other by one replaced letter, or by one more if the others are longer."""
    length = words.shape[1]
    if others.shape[1] == length:
        return (words != others).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(words == others[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def _top_trees(words: DataFrame, total: int) -> dict[int, Node]:
    """For each word length in a sample of at most ``SAMPLE_WORDS`` words, the top of its tree."""
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).toArrow()
    leaf = max(1.0, CELL_WORDS * len(sample) / max(1, total))
    trees = {}
    for length, _, letters in _by_length(sample):
        counts = letter_counts(letters)
        space = np.zeros(AXES, counts.dtype), np.full(AXES, length + 1, counts.dtype)
        trees[length] = _numbered(grow(counts, np.arange(len(counts)), leaf, space), count())
    return trees


def _numbered(node: Node, numbers: Iterator[int]) -> Node:
    """The tree with one number in place of each leaf's points."""
    if node.halves:
        return node._replace(halves=tuple(_numbered(half, numbers) for half in node.halves))
    return node._replace(points=np.array([next(numbers)]))


def _deal(trees: dict[int, Node]):
    """Sends words to the cell that holds them and to all cells that may hold a neighbour."""

    def cells(length: int, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        everyone = np.arange(len(counts))
        if length not in trees:
            yield 0, everyone
            return
        for leaf, asking in search(trees[length], counts, everyone, more, fewer):
            yield int(leaf.points[0]), asking

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, letters in _by_length(batch):
                counts = letter_counts(letters)
                for target, more, fewer, held in ((length, 0, 0, True), (length, 1, 1, False), (length + 1, 1, 0, False)):
                    for cell, some in cells(target, counts, more, fewer):
                        own = batch.take(pa.array(rows[some]))
                        whole = np.ones(len(some), np.int32)
                        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(whole * target), pa.array(whole * cell), pa.array(whole == held)], ["word", "n", "length", "cell", "held"])

    return deal


def _neighbours(cell: pa.Table) -> pa.Table:
    """All pairs of a word that the cell holds and one that asks."""
    held, asking = cell.filter(pc.field("held")), cell.filter(~pc.field("held"))
    found = [PAIRS.empty_table()]
    for _, _, letters in _by_length(held):
        counts = letter_counts(letters)
        tree = grow(counts, np.arange(len(counts)), LEAF_WORDS)
        for length, rows, own_letters in _by_length(asking):
            same = length == letters.shape[1]
            own_counts = letter_counts(own_letters).astype(counts.dtype)
            pairs = [(rows[:0], rows[:0])]
            for leaf, some in search(tree, own_counts, np.arange(len(rows)), 1, int(same)):
                step = max(1, PAIRS_AT_ONCE // len(leaf.points))
                for part in (some[i : i + step] for i in range(0, len(some), step)):
                    apart = np.abs(own_counts[part][:, None] - counts[leaf.points][None]).sum(axis=2, dtype=counts.dtype)
                    a, b = np.nonzero(apart <= 1 + same)
                    a, b = part[a], leaf.points[b]
                    right = one_edit(own_letters[a], letters[b])
                    pairs.append((a[right], b[right]))
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            one, other = asking.take(pa.array(rows[a])), held.take(pa.array(b))
            found.append(pa.table([one["word"], other["word"], other["n"]], schema=PAIRS))
            if not same:
                found.append(pa.table([other["word"], one["word"], one["n"]], schema=PAIRS))
    return pa.concat_tables(found)


def near_words(words: DataFrame) -> DataFrame:
    """Each ``word`` with every other that is one edit away, as ``near`` and ``near_n``; ``words`` holds ``word`` and ``n``."""
    words = words.select("word", "n").where("word <> ''")
    dealt = words.mapInArrow(_deal(_top_trees(words, words.count())), "word string, n long, length int, cell int, held boolean")
    return dealt.groupBy("length", "cell").applyInArrow(_neighbours, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Each word with the last of its forms; every round doubles how many forms are followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` holds distinct words and how often each occurs, ``n``.  A word's
    form is the most frequent word one edit away (of equals the smallest), if it
    is at least ``times`` as frequent; ``root`` follows the forms to the last.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= times * F.col("n")
    forms = words.select("word", "n").join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms)
    found = forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _without_one(word: str, at: int) -> str:
    return word[:at] + word[at + 1 :]


def count_words(documents: DataFrame, rare_slip: int = 97, least_length: int = 5, least_n: int = 3) -> DataFrame:
    """Words of all texts with how often each occurs, ``n``.

    Words are runs of Latin letters with A-Z made small.  To give every corpus some misspellings,
    one letter is left out where ``rare_slip`` divides the CRC-32 of ``doc_id``, a colon and the word (no id: an empty one).
    Shorter words than ``least_length`` and rarer ones than ``least_n`` are left out.  NULL text has no words.
    """

    def count_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            # U+00C0 to U+00FF are the letters of two bytes that begin with 0xC3.
            letter = IS_LETTER[data]
            letter[1:] |= data[:-1] == 0xC3
            data = np.where(letter, LOWER[data], np.uint8(0x20))
            found = words(data, offsets)
            ids = ["" if i is None else str(i) for i in part.column("doc_id").to_pylist()]
            seeds = np.array([crc32(f"{i}:".encode()) for i in ids], np.uint32)
            sums = crc32_of_runs(data, found.start, found.end, seeds[found.row])
            text = data.tobytes()
            slips = np.flatnonzero(sums % rare_slip == 0)
            slipped = [text[s:e].decode() for s, e in zip(found.start[slips].tolist(), found.end[slips].tolist(), strict=True)]
            slipped = [_without_one(word, at % len(word)) for word, at in zip(slipped, sums[slips].tolist(), strict=True)]
            later_bytes = np.r_[0, np.cumsum((data & 0xC0) == 0x80)]
            length = found.end - found.start - (later_bytes[found.end] - later_bytes[found.start])
            whole = np.flatnonzero((sums % rare_slip != 0) & (length >= least_length))
            _, first, n = np.unique(found.key[whole], return_index=True, return_counts=True)
            first = whole[first]
            distinct = [text[s:e] for s, e in zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])
            slipped = [word for word in slipped if len(word) >= least_length]
            yield pa.RecordBatch.from_arrays([pa.array(slipped, pa.string()), pa.array(np.ones(len(slipped), np.int64))], ["word", "n"])

    found = documents.select("doc_id", "text").mapInArrow(count_slice, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n)


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the more frequent spelling that it is a variant of."""
    return group_variants(stored(count_words(spark.read.parquet(f"{folder}/documents.parquet"))))
