"""Language of a text by rank-order n-gram profiles.

A text's profile is its most frequent character n-grams (1 to 3 letters, words
padded with a space) in order of frequency.  A language's profile is the same
list over all its learning texts.  The language whose profile is least out of
place wins: each n-gram of the text counts how far its rank is from its rank in
the language's profile, or the full profile length where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agentlens.llm.text import SMALL_SLICE_BYTES, counted, slices

PROFILE = 300
UNKNOWN = "und"
LEAST_LABELLED = 20
GAP = ord(" ")


def _is_letter(codes: np.ndarray) -> np.ndarray:
    table = np.zeros(0x110000, bool)
    table[codes] = True
    seen = np.flatnonzero(table)
    table[seen] = [chr(i).isalpha() for i in seen]
    return table[codes]


def _letter_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all rows, each other run of characters as one space, and where rows begin and end."""
    texts = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) + np.arange(1, len(texts) + 1)
    codes = np.frombuffer("\n".join(["", *texts.to_pylist(), ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(codes)
    keep = letter | np.r_[True, letter[:-1]]
    keep[0] = True
    keep[ends] = True
    place = np.cumsum(keep) - 1
    return np.where(letter, codes, GAP)[keep].astype(np.uint64), place[np.r_[0, ends]]


def _grams(codes: np.ndarray) -> np.ndarray:
    """Keys of all n-grams of 1 to 3 characters that hold a letter and no inner space."""
    if len(codes) < 3:
        return np.zeros(0, np.uint64)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    two, gap = np.uint64(21), np.uint64(GAP)
    pairs = (a << two) | b
    triples = (pairs << two) | c
    return np.concatenate([b[b != gap], pairs[(a != gap) | (b != gap)], triples[b != gap]])


def profile(codes: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by n-gram."""
    keys, count = counted(_grams(codes))
    if len(keys) > size:
        least = np.partition(count, len(count) - size)[len(count) - size]
        keys, count = keys[count >= least], count[count >= least]
    return keys[np.lexsort((keys, -count))][:size]


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Profile of each language in ``lang`` over all labelled texts; rows without text or language teach nothing.

    Only the profiles, ``size`` n-grams a language, come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs = part.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                codes, _ = _letter_codes(part.column("text").filter(pa.array(langs == lang)))
                keys, n = counted(_grams(codes))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    found: dict[str, list[int]] = {}
    for lang, gram, _ in sorted(ranked.where(F.col("rank") <= size).select("lang", "gram", "rank").collect(), key=lambda r: (r[0], r[2])):
        found.setdefault(lang, []).append(gram)
    return found


def predict_language(documents: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (1: ranks as in the language's profile, 0: no n-gram shared).

    ``lang_pred`` is ``und`` with score 0 for a NULL text, a text without a
    letter, and every text where no profile was learned.  Equal distances go to
    the language first in order.  Every row and column is kept; columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.uint64))
    ranks = np.full((len(known) + 1, len(langs)), size, np.int32)
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(known, np.array(profiles[lang], np.uint64)), i] = np.arange(len(profiles[lang]))

    def nearest(codes: np.ndarray) -> tuple[str, float]:
        own = profile(codes, size)
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = ranks[at]
        out_of_place = np.where(there == size, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(out_of_place.argmin())
        return langs[best], 1 - float(out_of_place[best]) / (size * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            codes, bounds = _letter_codes(part.column("text"))
            found = [nearest(codes[a : b + 1]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "lang_pred", "score"])

    rest = documents.drop("lang_pred", "score")
    schema = rest.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rest.mapInArrow(predict, schema)


def _length_class(text: F.Column) -> F.Column:
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int")


def usual_score(labelled: DataFrame, profiles: dict[str, list[int]]) -> F.Column:
    """Whether ``score`` is usual for texts of the language ``lang_pred`` and the length of ``text``.

    ``labelled`` texts, which should not be those that the profiles were learned
    from, show what is usual: each is scored whole and cut to every shorter length
    class (lengths double).  A score is unusual if only one in a thousand of them is
    lower, and if it is also more than three times the distance between their
    quartiles below the lower one.  Where a language has too few texts of a
    length, those of all languages decide, and where these are too few as well,
    the next shorter length.
    """
    text = F.col("text")
    cut = F.transform(F.sequence(F.lit(0), _length_class(text)), lambda k: F.substring(text, F.lit(1), F.ceil(F.pow(2.0, k) * 1.5).cast("int")))
    cuts = labelled.where("text <> '' AND lang IS NOT NULL").select("lang", F.explode(cut).alias("text"))
    right = predict_language(cuts, profiles).where("lang = lang_pred").select(F.explode(F.array("lang", F.lit(""))).alias("lang"), _length_class(text).alias("length"), "score")
    quartiles = right.groupBy("lang", "length").agg(F.count("*").alias("n"), F.percentile_approx("score", [0.001, 0.25, 0.75], 10_000).alias("q")).where(F.col("n") >= LEAST_LABELLED)
    found = {(r.lang, r.length): min(r.q[0], r.q[1] - 3 * (r.q[2] - r.q[1])) for r in quartiles.collect()}
    least = F.lit(0.0)
    for lang in profiles:
        limits = [0.0]
        for length in range(32):
            limits.append(found.get((lang, length), found.get(("", length), limits[-1])))
        least = F.when(F.col("lang_pred") == lang, F.get(F.array(*map(F.lit, limits[1:])), _length_class(text))).otherwise(least)
    return F.col("score") >= least


def learning_row(parts: int) -> F.Column:
    """True for rows to learn from: all but those whose id's CRC-32 leaves 1 when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts != 1


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds and held out on the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn_profiles(documents.where(learning_row(3)))
    predicted = predict_language(documents.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", (~learning_row(3)).alias("held_out"), "lang_pred", "score")
