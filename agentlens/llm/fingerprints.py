"""SimHash fingerprints of texts, and search for all fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Each term votes on
every bit of the fingerprint with its hash, for one or for zero, and weighs as
much as it has characters.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HASHES = 2
BITS = 64 * HASHES
WORD_GAP = "[ \\t-\\r]+"
BUCKET_DOCUMENTS = 2048
MOST_BUCKETS = 1 << 16
# Two 32-bit counters fit one sum: bits i and i + 32 of a hash.
LANES = (1 << 32) + 1


def _with_terms(frame: DataFrame, text: str) -> DataFrame:
    """A row for each pair of neighbouring words, with its hashes and weight, beside the other columns."""
    words = F.split(text, WORD_GAP)
    pairs = frame.withColumn("words", words).select(*[c for c in frame.columns if c != text], F.inline(F.arrays_zip(F.col("words").alias("w"), F.expr("slice(words, 2, size(words))").alias("v"))).alias("w", "v"))
    hashes = [F.xxhash64("w", "v", F.lit(i)).alias(f"hash{i}") for i in range(HASHES)]
    return pairs.select(*[c for c in frame.columns if c != text], *hashes, (F.length("w") + F.coalesce(F.length("v"), F.lit(0)) + 1).cast("long").alias("weight"))


def _votes() -> list[Column]:
    sums = [F.sum(F.col("weight") * F.shiftrightunsigned(f"hash{k}", i).bitwiseAND(F.lit(LANES))).alias(f"votes{k}_{i}") for k in range(HASHES) for i in range(32)]
    return [*sums, F.sum("weight").alias("weight")]


def _fingerprint(k: int) -> Column:
    """64 bits of the fingerprint: those that more than half of the weight voted for."""
    bits = []
    for i in range(32):
        votes = F.col(f"votes{k}_{i}")
        for bit, ones in ((i, votes.bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(votes, 32))):
            bits.append(F.when(ones * 2 > F.col("weight"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0)))
    return reduce(Column.bitwiseOR, bits)


def simhash(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` of each text with its fingerprint, ``BITS`` bits as an array of longs named ``bits``.

    ``keys`` must tell texts apart.  Equal texts have equal fingerprints; a NULL
    text is read as an empty one.
    """
    terms = _with_terms(texts.select(*keys, F.coalesce("text", F.lit("")).alias("text")), "text")
    return terms.groupBy(*keys).agg(*_votes()).select(*keys, F.array(*[_fingerprint(k) for k in range(HASHES)]).alias("bits"))


def as_text(bits: Column) -> Column:
    """A fingerprint in hexadecimal."""
    return F.lower(F.concat(*[F.lpad(F.hex(bits[k]), 16, "0") for k in range(HASHES)]))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, [F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(HASHES)])


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both sides have ``bits``; the result has ``query``, ``found`` (both as
    ``bits``) and ``distance``, once for each pair of different values.  The bits
    are cut into ``radius + 1`` blocks.  Two fingerprints within the radius agree
    on a whole block, so a table for each block, with that block in front, finds
    every one.  Equal fingerprints are searched once.
    """
    width = -(-BITS // (radius + 1))

    def tables(frame: DataFrame, name: str) -> DataFrame:
        digits = F.concat(*[F.lpad(F.conv(F.hex(F.col("bits")[k]), 16, 2), 64, "0") for k in range(HASHES)])
        blocks = F.array(*[F.substring(digits, i * width + 1, width) for i in range(radius + 1)])
        return frame.select("bits").distinct().select(F.col("bits").alias(name), F.posexplode(blocks).alias("table", "block"))

    pairs = tables(queries, "query").join(tables(fingerprints, "found"), ["table", "block"])
    return pairs.withColumn("distance", distance(F.col("query"), F.col("found"))).where(F.col("distance") <= radius).select("query", "found", "distance").distinct()


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<bigint>")


def _bucket(key: Column, ends: list[int]) -> Column:
    """How many of the sorted ``ends`` are smaller: first by every n-th of them, then among n."""
    n = int(len(ends) ** 0.5) + 1
    whole = F.size(F.filter(_longs(ends[n - 1 :: n]), lambda x: x < key)) * n
    return whole + F.size(F.filter(F.slice(_longs(ends), whole + 1, n), lambda x: x < key))


def with_next(documents: DataFrame, bucket_documents: int = BUCKET_DOCUMENTS) -> DataFrame:
    """``doc_id`` and ``text`` with ``next_text``, that of the next smaller ``doc_id``; after the smallest comes the largest.

    Documents are dealt into buckets of neighbouring ids, and ``place`` counts
    within a ``bucket``.  The last row of a bucket is the first document of the
    next one once more, with ``again`` set.  Only the largest id of each bucket
    comes to the driver.  A NULL ``doc_id`` comes after all others; rows of one
    ``doc_id`` are in the order of their texts.
    """
    keyed = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    buckets = min(keyed.count() // bucket_documents + 1, MOST_BUCKETS)
    cuts: list[int] = []
    if buckets > 1:
        shares = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(keyed.agg(F.percentile_approx("key", shares, 10 * buckets)).first()[0]))
    ends = sorted(row["last"] for row in keyed.groupBy(_bucket(F.col("key"), cuts).alias("bucket")).agg(F.max("key").alias("last")).collect())
    own = F.struct(F.col("own").alias("bucket"), F.lit(False).alias("again"))
    next_one = F.struct(F.pmod(F.col("own") + 1, F.lit(max(1, len(ends)))).alias("bucket"), F.lit(True).alias("again"))
    is_end = F.get(_longs(ends), F.col("own")) == F.col("key")
    dealt = keyed.withColumn("own", _bucket(F.col("key"), ends)).select("doc_id", "text", "key", F.inline(F.when(is_end, F.array(own, next_one)).otherwise(F.array(own))))
    order = Window.partitionBy("bucket").orderBy("again", F.desc("key"), "text")
    return dealt.select("doc_id", "text", "bucket", "again", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """How far the fingerprint of each text moves when its second half is replaced, and how far the next document's is.

    The edited text ends with the beginning of the next document instead of its
    own last half.  Likeness is the share of equal bits.  Per row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.
    """
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
    rows = with_next(documents).select("doc_id", "bucket", "again", "place", text.alias("text"), edited.alias("edited"))
    versions = rows.select(
        "doc_id", "bucket", "again", "place", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.when(F.col("again"), F.array("text")).otherwise(F.array("text", "edited"))).alias("version", "text"),
    )
    found = simhash(versions, ["doc_id", "bucket", "again", "place", "n_chars", "edited_sha256", "version"])
    order = Window.partitionBy("bucket").orderBy("place", "version")
    beside = found.select("*", F.lead("bits", 1).over(order).alias("edited"), F.lead("bits", 2).over(order).alias("following"))
    likeness = [(1 - distance(F.col("bits"), F.col(x)) / BITS).alias(f"near_{name}") for x, name in (("edited", "edited"), ("following", "next"))]
    own = beside.where("version = 0 AND NOT again")
    return own.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("bits")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"), *likeness)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, beside those of its edited text and of the next document."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
