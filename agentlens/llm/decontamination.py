"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words inside a sentence)
and units after a number turn into typed slots.  Runs of template words that a
document shares with a benchmark item are found in a hash table; along each
aligned stretch, one value of the item must always stand for one value of the
document.  Documents are flagged when such stretches cover enough of an item.

Names show only in texts with ordinary capitals, so all texts are also compared
word by word in small letters, without slots.  That finds copies in small letters
or all capitals.

A name that opens a sentence looks like any other opening word.  A third reading
therefore takes every capitalised opening word for a name.  Only its full runs count, and
only those in which at least half of the words are no slots.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.text import LOWER, SMALL_SLICE_BYTES, runs, slices, text_bytes, words

WINDOW = 8
SHORTEST = 3
COVERAGE = 0.5
BLOCK_CHARACTERS = 1 << 25
UNITS = "mm cm m km in ft mi g kg mg lb oz ml l s ms min h hr hrs sec second seconds minute minutes hour hours day days week weeks month months year years meter meters metre metres mile miles foot feet inch inches gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent cents usd eur percent degree degrees"

_LETTERS = np.array([chr(i).isalnum() or i >= 0x80 for i in range(256)])
_DIGITS = np.array([0x30 <= i <= 0x39 for i in range(256)])
_CAPITALS = np.array([0x41 <= i <= 0x5A for i in range(256)])
_STOPS = np.isin(np.arange(256), list(b'.!?:;\n\r"|'))
NUMBER, UNIT, NAME = (np.uint64(i) for i in (1, 2, 3))
PLAIN, OPENED = 1, 2


class Template(NamedTuple):
    """Words in order, slots as their type; ``value`` is the word that a slot replaced, 0 elsewhere.

    ``place`` is where each word stands in the text's template.
    """

    row: np.ndarray
    key: np.ndarray
    value: np.ndarray
    place: np.ndarray


def _lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of ASCII and Latin-1 made small."""
    lower = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    lower[accented] += 0x20
    return lower


def readings(column: pa.Array) -> tuple[Template, Template, Template]:
    """The template words of a text column, where neighbouring numbers or names share one slot, its plain words, and the template with opening words as names."""
    data, offsets = text_bytes(column)
    found = words(_lower(data), offsets, ~_LETTERS)
    if not len(found.row):
        return (Template(found.row, found.key, found.key, found.row),) * 3
    digits, stops = (np.append(0, np.cumsum(x[data])) for x in (_DIGITS, _STOPS))
    opens = np.append(True, (found.row[1:] != found.row[:-1]) | (stops[found.start[1:]] > stops[found.end[:-1]]))
    key = found.key.copy()
    second = data[np.minimum(found.start + 1, found.end - 1)]
    capitalised = _CAPITALS[data[found.start]] & ~_CAPITALS[second]
    key[capitalised & ~opens] = NAME
    key[digits[found.end] > digits[found.start]] = NUMBER
    units = words(*text_bytes(pa.array([UNITS]))).key
    key[1:][(key[:-1] == NUMBER) & ~opens[1:] & np.isin(found.key[1:], units)] = UNIT
    slot = key <= NAME
    keep = np.append(True, ~(slot[1:] & (key[1:] == key[:-1]) & (found.row[1:] == found.row[:-1])))
    slots = Template(found.row[keep], key[keep], np.where(slot, found.key, 0)[keep], np.arange(keep.sum()))
    place = np.cumsum(keep) - 1
    key[capitalised & opens & (key > NAME)] = NAME
    slot = key <= NAME
    # In "If Anna" the last word is the name.
    last = np.append(~(slot[:-1] & (key[1:] == key[:-1]) & (found.row[1:] == found.row[:-1]) & ~opens[1:]), True)
    opened = Template(found.row[last], key[last], np.where(slot, found.key, 0)[last], place[last])
    return slots, Template(found.row, found.key, np.zeros_like(found.key), place), opened


def _matches(documents: DataFrame, items: pa.Table, window: int, coverage: float) -> DataFrame:
    """Pairs of documents and the given benchmark items."""
    item_ids = items.column("item_id").to_pylist()
    known = readings(items.column("text").combine_chunks())
    length = np.bincount(known[0].row, minlength=len(item_ids))
    tables = []
    for reading, item in enumerate(known):
        sizes = np.where(length >= SHORTEST, np.minimum(np.bincount(item.row, minlength=len(item_ids)), window), 0)
        if reading == OPENED:
            sizes[sizes < window] = 0
        n_plain = np.append(0, np.cumsum(item.key > NAME))
        for size in sorted({int(s) for s in sizes if s}):
            places: dict[int, list[int]] = defaultdict(list)
            first, key = runs(item.key, item.row, size)
            own = sizes[item.row[first]] == size
            if reading == OPENED:
                own &= 2 * (n_plain[first + size] - n_plain[first]) >= size
            for i, k in zip(first[own].tolist(), key[own].tolist(), strict=True):
                places[k].append(i)
            if places:
                tables.append((reading, size, np.array(sorted(places), np.uint64), places))

    def consistent(text: Template, item: Template, at: int, item_at: int, size: int, values: dict[int, int]) -> bool:
        """Whether the slots of this run agree with those before it."""
        pairs = [(x, y) for x, y in zip(item.value[item_at : item_at + size].tolist(), text.value[at : at + size].tolist(), strict=True) if x]
        return all(values.setdefault(x, y) == y for x, y in pairs)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            texts = readings(part.column("text"))
            covered: dict[tuple[int, int], set[int]] = defaultdict(set)
            slots: dict[tuple[int, int, int, int], dict[int, int]] = defaultdict(dict)
            agreeing: Counter[tuple[int, int, int, int]] = Counter()
            for reading, size, keys, places in tables:
                text, item = texts[reading], known[reading]
                first, key = runs(text.key, text.row, size)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = keys[at] == key
                for i, k in zip(first[hit].tolist(), key[hit].tolist(), strict=True):
                    for j in places[k]:
                        pair = int(text.row[i]), int(item.row[j])
                        alignment = *pair, reading, i - j
                        if reading == PLAIN or consistent(text, item, i, j, size, slots[alignment]):
                            covered[pair].update(item.place[j : j + size].tolist())
                            agreeing[alignment] += 1
            # The alignment with most runs tells which values differ.
            best = dict.fromkeys(covered, (0, 0))
            for alignment, values in slots.items():
                if alignment[:2] in best:
                    best[alignment[:2]] = max(best[alignment[:2]], (agreeing[alignment], sum(x != y for x, y in values.items())))
            rows = [(row, item_ids[item], len(found) / int(length[item]), best[row, item][1]) for (row, item), found in covered.items() if len(found) >= coverage * length[item]]
            if rows:
                row, item, share, change = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(change, pa.int64())], ["doc_id", "item_id", "coverage", "changed_slots"])

    return documents.mapInArrow(match, "doc_id long, item_id long, coverage double, changed_slots long")


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and benchmark item it holds: ``doc_id``, ``item_id``, ``coverage``, ``changed_slots``.

    ``coverage`` is the share of the item's template words found in shared runs
    of ``window`` template words or plain words (the whole item where it is
    shorter), ``changed_slots``
    how many of its numbers, names and units have another value.  Items of fewer
    than three template words, and NULL texts on either side, match nothing.  The
    benchmark is read in blocks of bounded size, each matched with all documents.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionAll, [_matches(texts, items.where(block == i).toArrow(), window, coverage) for i in range(blocks)])


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a question of the benchmark."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
