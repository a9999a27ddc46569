"""Finding personal data in texts: strict patterns, and boosted trees for what they miss.

1.  Strict patterns with checks (octets, Luhn digit, number of digits) give the
    base spans, which always count.
2.  In the rest of each text, wider patterns propose further spans: e-mail
    addresses written out, as in ``ann(at)host.org``, and runs of digits with separators.
3.  Gradient-boosted trees tell personal data from dates, versions, amounts and
    other numbers by format and context.  They learn from phone numbers, cards
    and addresses rewritten without their strict form, and from other numbers put
    in the same places: at most ``SEEDS`` strict matches of the texts, and as many
    made-up ones, so that texts with few matches or none are treated alike.
4.  On examples held out from learning, each kind gets the lowest limit above
    which enough are right; proposals above it count too.

Everything runs as DataFrame expressions and Spark's own gradient boosting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
EMAIL, _, CARD, PHONE = range(4)
# A match starts where its first run of characters does, or where the last match ended; no run is read twice.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WRITTEN_EMAIL = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[a-z0-9-]{1,63}+(?: ?(?:\(dot\)|\[dot\]|\.) ?[a-z0-9-]{1,63}+){1,8}"
DIGIT_RUN = r"(?<![\p{L}0-9])\(?[0-9][0-9()\x20./-]*[0-9](?![\p{L}0-9])"
DATE = r"(?<![0-9])(?:(?:1[5-9]|20)[0-9]{2}[-/. ](?:0?[1-9]|1[0-2])[-/. ](?:3[01]|[12][0-9]|0?[1-9])|(?:3[01]|[12][0-9]|0?[1-9])[-/. ](?:3[01]|[12][0-9]|0?[1-9])[-/. ](?:1[5-9]|20)[0-9]{2})(?![0-9])"
CONTEXT = 16
SEEDS = 2_000
PRECISION = 0.98
# Arrays grow, and texts are cut, in blocks of this size (a power of two for texts).
ITEMS = 256
CHARACTERS_LOG2 = 10

# How examples are rewritten: kind, pattern, replacement, and the words before it where they matter.
LOOSE_FORMS = [
    (EMAIL, "@", "(at)", None),
    (EMAIL, "@", " [at] ", None),
    (EMAIL, r"@([^.]+)\.", " (at) $1 (dot) ", None),
    (CARD, r"([0-9]{4})[ -]?(?=[0-9])", "$1.", None),
    (CARD, r"([0-9]{4})[ -]?(?=[0-9])", "$1 / ", None),
    (PHONE, r"^\+", "", None),
    (PHONE, r"^\+", "00", None),
    (PHONE, r"^\+[0-9]{1,3}[ .(-]*([0-9]{2,4})[ .)-]*", "($1) ", None),
    (PHONE, r"^\+[0-9]{1,3}[ .(-]*([0-9]{2,4})[ .)-]*", "$1-", None),
    (PHONE, r"^\+[0-9]{1,3}[ .(-]*([0-9]{2,4})[ .)-]*", "0$1 / ", None),
    (PHONE, r"^\+[0-9]{1,3}[ .(-]*|[ .()-]", "", "please call "),
]
# Other numbers and phrases; Y, M and D stand for a year, month and day, 9 for any digit.
OTHER_FORMS = [
    (EMAIL, "waited (at) noon.Then"),
    (EMAIL, "sold (at) 9.99"),
    (EMAIL, "all [at] 99.9"),
    *[(PHONE, form) for form in (
        "Y-M-D", "D.M.Y", "D/M/Y", "M/D/Y", "Y/M/D", "Y-M-D 99.99", "D.M.Y - D.M.Y", "Y-Y", "Y - Y", "Y Y", "Y/Y", "YMD",
        "9.99.9.9999", "99.9.9999", "99.99.99-9", "9.9.9-999999", "9.999.999", "99 999 999", "999.999.999", "9 999 999.99",
        "9999999", "99999999", "9999999999", "999999999999", "9 99 9 99 9 9", "99 99 99 99 99 99", "9.99 9.99 9.99", "999-9-99-999999-9", "99999-99999",
    )],
    (CARD, "978-9-99-999999-9"),
    (CARD, "9999999999999.99"),
    (CARD, "99.99 99.99 99.99 99.99"),
    (CARD, "Y-M-D 99.99.99"),
]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``first``, and what ``step`` makes of the last value and each item.

    An array is copied whenever it grows, so values are gathered in blocks: the
    time grows with the number of items, not with its square.
    """

    def of_items(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(ITEMS)), lambda i: F.slice(items, i + 1, ITEMS))

        def with_block(done: Column, block: Column) -> Column:
            last = F.element_at(F.element_at(done, -1), -1)
            values = F.aggregate(block, F.array(last), lambda values, x: F.concat(values, F.array(step(F.element_at(values, -1), x))))
            return F.concat(done, F.array(F.slice(values, 2, ITEMS)))

        return F.flatten(F.aggregate(blocks, F.array(F.array(first)), with_block))

    return _once(items, of_items)


def _spans(text: Column, pattern: str, rank: int, passes: Callable[[Column], Column]) -> Column:
    """Places (in characters) of all matches that ``passes`` accepts, with what stands around them."""

    def placed(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]
        # What lies between the matches gives their places.
        pairs = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("gap"), F.slice(between, 2, F.size(found)).alias("next"))
        ends = _running(pairs, F.lit(0), lambda end, x: end + F.length(x["gap"]) + F.length(x["match"]))
        return F.transform(
            F.arrays_zip(pairs.alias("pair"), F.slice(ends, 2, F.size(found)).alias("end")),
            lambda x: F.struct(
                (x["end"] - F.length(x["pair"]["match"])).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
                x["pair"]["match"].alias("match"), F.right(x["pair"]["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["pair"]["next"], F.lit(2)).alias("after"),
            ),
        )

    def of_found(found: Column) -> Column:
        # Most texts have no match, and are not split.
        parts = F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between"))
        return F.coalesce(F.when(F.size(found) > 0, F.filter(_once(parts, placed), lambda x: passes(x["match"]))), F.array())

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), of_found)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


PASSES = {"email": lambda _: F.lit(True), "ip": _is_ip, "card": _is_card, "phone": lambda match: F.length(_digits(match)).between(9, 15)}


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with what its ``spans`` cover replaced; of overlapping spans the first gives the label."""

    def of_blocks(blocks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.shiftright(start, CHARACTERS_LOG2)
            near = F.array_join(F.slice(blocks, first + 1, F.shiftright(end - 1, CHARACTERS_LOG2) - first + 1), "")
            return F.substring(near, start - F.shiftleft(first, CHARACTERS_LOG2) + 1, end - start)

        def of_ends(ends: Column) -> Column:
            pieces = F.transform(
                F.arrays_zip(spans.alias("span"), F.slice(ends, 1, F.size(spans)).alias("covered")),
                lambda x: F.when(x["span"]["start"] >= x["covered"], F.concat(part(x["covered"], x["span"]["start"]), label(x["span"]))).otherwise(""),
            )
            return F.concat(F.array_join(pieces, ""), part(F.element_at(ends, -1), F.length(text)))

        return _once(_running(spans, F.lit(0), lambda end, x: F.greatest(end, x["end"])), of_ends)

    # A character's place in a long text is found by counting from its start, so only short blocks are searched.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << CHARACTERS_LOG2}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _once(blocks, of_blocks)).otherwise(text)


def _proposals(text: Column) -> Column:
    """Spans of the wider patterns, ranked by the kind they would be."""
    card = lambda match: _is_card(match)
    runs = _spans(text, DIGIT_RUN, PHONE, lambda match: F.length(_digits(match)).between(7, 15) | card(match))
    ranked = F.transform(runs, lambda x: x.withField("rank", F.when(card(x["match"]), CARD).otherwise(PHONE)))
    return F.concat(ranked, _spans(text, WRITTEN_EMAIL, EMAIL, PASSES["email"]))


def _features() -> dict[str, Column]:
    match, before, after = F.col("match"), F.lower("before"), F.col("after")
    groups = F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0))
    sizes = F.transform(groups, F.length)
    count = lambda characters: F.length("match") - F.length(F.translate("match", characters, ""))
    return {
        "kind": F.col("rank"),
        "digits": F.length(_digits(match)),
        "characters": F.length(match),
        "groups": F.size(groups),
        "dots": count("."),
        "dashes": count("-"),
        "spaces": count(" "),
        "slashes": count("/"),
        "brackets": count("()"),
        "longest_group": F.coalesce(F.array_max(sizes), F.lit(0)),
        "shortest_group": F.coalesce(F.array_min(sizes), F.lit(0)),
        "first_group": F.coalesce(F.get(sizes, F.lit(0)), F.lit(0)),
        "last_group": F.coalesce(F.get(sizes, F.size(groups) - 1), F.lit(0)),
        "leading_zero": match.rlike(r"^\(?0"),
        "holds_date": match.rlike(DATE),
        "holds_years": match.rlike(r"^(?:1[5-9]|20)[0-9]{2}\D+(?:1[5-9]|20)[0-9]{2}$"),
        "ends_in_domain": match.rlike(r"[. )\]][a-z]{2,12}$"),
        "says_contact": before.rlike("tel|phone|call|mobil|fax|mail|contact|whatsapp|sms"),
        "says_payment": before.rlike("card|visa|account|iban|credit"),
        "says_other": before.rlike(r"version|licen|page|isbn|order|invoice|\bno\.|#"),
        "before_stop": after.rlike(r"^[.,;!?)]"),
    }


def _with_features(rows: DataFrame) -> DataFrame:
    features = _features()
    rows = rows.select("*", *[x.cast("double").alias(f"is_{name}") for name, x in features.items()])
    return VectorAssembler(inputCols=[f"is_{name}" for name in features], outputCol="features").transform(rows).drop(*[f"is_{name}" for name in features])


def _made_up_seeds(session: SparkSession) -> DataFrame:
    """Phone numbers, cards and addresses in their strict form, from hashes."""
    digits = F.lpad((F.abs(F.xxhash64("id")) % 10**15).cast("string"), 15, "1")
    part = lambda start, length: F.substring(digits, F.lit(start), length if isinstance(length, Column) else F.lit(length))
    with_check_digit = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(digits, d.cast("string"))), lambda x: F.call_function("luhn_check", x))[0]
    country = F.concat(F.lit("+"), (F.col("id") % 98 + 1).cast("string"))
    phones = F.array(
        F.concat(country, F.lit(" ("), part(1, 3), F.lit(") "), part(4, 3), F.lit("-"), part(7, 4)),
        F.concat(country, F.lit(" "), part(1, 3), F.lit(" "), part(4, 7)),
        F.concat(country, F.lit("-"), part(1, 2), F.lit("-"), part(3, 3), F.lit("-"), part(6, 4)),
        F.concat(country, F.lit(" "), part(1, 3), F.lit(" "), part(4, 2), F.lit(" "), part(6, 2), F.lit(" "), part(8, 2)),
    )
    name = lambda start: F.translate(part(start, F.pmod(F.xxhash64("id", F.lit(start)), F.lit(4)).cast("int") + 2), "0123456789", "aneoritlsu")
    email = F.concat(name(1), F.lit("."), name(6), F.lit("@"), name(11), F.get(F.array(*map(F.lit, [".org", ".com", ".de", ".co.uk"])), (F.col("id") % 4).cast("int")))
    rank = F.get(F.array(F.lit(PHONE), F.lit(PHONE), F.lit(EMAIL), F.lit(CARD)), F.pmod(F.xxhash64("id", F.lit("kind")), F.lit(4)).cast("int"))
    match = F.when(rank == PHONE, F.get(phones, (F.col("id") % 4).cast("int"))).when(rank == CARD, with_check_digit).otherwise(email)
    before = F.get(F.array(*map(F.lit, ["", "and then ", "about ", "see "])), F.pmod(F.xxhash64("id", F.lit("before")), F.lit(4)).cast("int"))
    return session.range(SEEDS).select(rank.alias("rank"), match.alias("match"), before.alias("before"), F.lit(" ").alias("after"))


def _examples(seeds: DataFrame) -> DataFrame:
    """Each seed in all loose forms of its kind (label 1), and other numbers and phrases in its place (label 0)."""
    draw = lambda salt, size: F.pmod(F.xxhash64("match", "before", F.lit(salt)), F.lit(size))
    two = lambda value: F.lpad(value.cast("string"), 2, "0")

    def filled(form: str) -> Column:
        # Each letter and digit of a form gets a value of its own.
        marks = {"Y": lambda i: (draw(f"{form}{i}", 130) + 1900).cast("string"), "M": lambda i: two(draw(f"{form}{i}", 12) + 1), "D": lambda i: two(draw(f"{form}{i}", 28) + 1), "9": lambda i: draw(f"{form}{i}", 10).cast("string")}
        if form[0] in "aws":
            marks = {"9": marks["9"]}
        return F.concat(*[marks[c](i) if c in marks else F.lit(c) for i, c in enumerate(form)])

    loose = [F.struct(F.lit(1.0).alias("label"), F.lit(rank).alias("rank"), F.regexp_replace("match", pattern, to).alias("match"), (F.lit(before) if before else F.col("before")).alias("before")) for rank, pattern, to, before in LOOSE_FORMS]
    other = [F.struct(F.lit(0.0).alias("label"), F.lit(rank).alias("rank"), filled(form).alias("match"), F.col("before").alias("before")) for rank, form in OTHER_FORMS]
    rows = seeds.select(F.col("rank").alias("seed"), "after", F.explode(F.filter(F.array(*loose, *other), lambda x: x["rank"] == F.col("rank"))).alias("x"))
    return rows.select("x.*", "after")


def _accepted(proposals: DataFrame, seeds: DataFrame, precision: float) -> DataFrame:
    """The proposals that score as high as examples that are nearly all personal data."""
    examples = stored(_with_features(_examples(seeds.unionByName(_made_up_seeds(seeds.sparkSession)))).select("rank", "label", "features", F.xxhash64("match", "before").alias("chosen")))
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=1, cacheNodeIds=False).fit(examples.where("chosen % 2 = 0"))
    score = F.floor(vector_to_array("probability")[1] * 100)
    counts = model.transform(examples.where("chosen % 2 <> 0")).groupBy("rank", score.alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    least, above, failed = {}, {}, {}
    for r in counts.orderBy(F.desc("score")).collect():
        right, total = above.get(r["rank"], (0.0, 0))
        above[r["rank"]] = right, total = right + r["right"], total + r["all"]
        if right >= precision * total:
            least[r["rank"]] = r["score"]
            failed[r["rank"]] = 0
        else:
            failed[r["rank"]] = failed.get(r["rank"]) or r["score"]
    # Halfway to the next lower score of an example, where too few are right.
    least = {rank: (score + failed[rank]) / 2 for rank, score in least.items()}
    enough = F.lit(False)
    for rank, limit in least.items():
        enough |= (F.col("rank") == rank) & (score >= limit)
    return model.transform(_with_features(proposals)).where(enough).select("doc_id", "text_key", "start", "rank", "end")


def find_private_data(documents: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, ``base`` and ``spans``.

    Both are arrays of ``start``, ``rank`` and ``end``, in that order: characters
    from ``start`` to before ``end`` are of the kind ``KINDS[rank]``.  ``base`` has
    what the strict patterns find, ``spans`` that and what the model adds outside
    it.  A NULL text has none.  ``text_key`` tells apart texts that share a
    ``doc_id``.  The model learns from at most ``SEEDS`` strict matches, chosen by hash.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    strict = F.array_sort(F.concat(*[_spans(F.col("text"), STRICT[kind], rank, PASSES[kind]) for rank, kind in enumerate(KINDS)]))
    hidden = _replaced(F.col("text"), F.col("base"), lambda x: F.repeat(F.lit("|"), x["end"] - x["start"]))
    found = stored(texts.select("*", strict.alias("base")).select("doc_id", "text_key", "base", hidden.alias("rest")).select("doc_id", "text_key", "base", _proposals(F.col("rest")).alias("proposals")))
    seeds = found.select(F.explode("base").alias("x")).select("x.rank", "x.match", "x.before", "x.after").where(F.col("rank").isin(EMAIL, CARD, PHONE)).orderBy(F.xxhash64("match", "before"), "match", "before", "after").limit(SEEDS)
    proposals = found.select("doc_id", "text_key", F.explode("proposals").alias("p")).select("doc_id", "text_key", "p.*")
    added = _accepted(proposals, seeds, precision).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "rank", "end")).alias("added")).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    base = F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end")))
    both = found.select("doc_id", "text_key", base.alias("base")).join(added, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return both.select("doc_id", "text_key", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans"))


def redact(documents: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the first gives the kind and all are covered.  Every row
    and column is kept, and NULL text stays NULL.
    """
    found = find_private_data(documents, precision).where("size(spans) > 0").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "spans").distinct()
    text, spans = documents["text"], found["spans"]
    joined = documents.join(found, documents["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(text) == found["key"]), "left")
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    redacted = _replaced(text, spans, lambda x: F.get(labels, x["rank"]))
    return joined.select(*[F.when(spans.isNull(), text).otherwise(redacted).alias("text") if c == "text" else documents[c] for c in documents.columns])


def _joined(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def locate_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much the strict patterns find of each kind, and where all of it is."""
    found = find_private_data(spark.read.parquet(f"{folder}/documents.parquet"))
    ranks = F.transform("base", lambda x: x["rank"])
    counts = [(F.size("base") - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
