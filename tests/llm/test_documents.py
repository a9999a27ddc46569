"""Operators on documents against plain Python versions, on small texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from agentlens.llm.decontamination import find_leaks
from agentlens.llm.fingerprints import BITS, distance, fingerprint_edits, simhash, within_radius
from agentlens.llm.language import learn_profiles, predict_language
from agentlens.llm.packing import best_fit, pack_corpus, pack_documents
from agentlens.llm.private_data import find_private_data, locate_private_data, redact
from agentlens.llm.repeats import drop_repeats
from agentlens.llm.scoring import gram_counts, score_texts
from agentlens.llm.similarity import least_matches, similar_documents
from agentlens.llm.token_counts import PieceCounter, count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def small(text: str | None) -> str:
    """The text with A-Z, and no other capitals, made small."""
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def made_up(count: int, seed: int = 3) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two  three", "x" * 50_000, "Ünï 日本語 🙂 text"]
    passage = " ".join(rng.choices(vocabulary, k=30))
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        kind = rng.random()
        if kind < 0.2:
            words = (rng.choice(texts) or "").split()
            if words and kind < 0.1:
                words[rng.randrange(len(words))] = "changed"
        elif kind < 0.4:
            words[3:3] = passage.split()
        texts.append(" ".join(words))
    return [(i * 7, text, "xx", f"s{i % 3}") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up(120)


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_go_from_later_documents(documents, rows, none):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    first: dict = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    found = {r.doc_id: r for r in drop_repeats(documents).collect()}
    assert len(found) == len(rows)
    for i, own in words.items():
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j : j + 13])] < i for k in range(j, j + 13)}
        assert found[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
    assert drop_repeats(none).count() == 0


def test_similar_documents_are_those_of_a_comparison_of_all_pairs(documents, rows, none):
    def grams(text):
        words = WORD.findall(text or "")
        return {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(text) for i, text, *_ in rows}
    root, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links.update((a, b))
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    assert {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(documents).collect()} == {i: (root[i], links[i]) for i in sets}
    assert similar_documents(none).count() == 0


def test_fewest_matches_rise_with_the_values_compared():
    needed = [least_matches(0.8, 1e-4, n) for n in (25, 50, 75, 100, 125)]
    assert needed == sorted(needed) and 0 < needed[0] < 20 and needed[-1] < 100


def test_scores_are_probabilities_and_better_than_words_alone(spark, documents, rows, none):
    training = documents.where("doc_id % 5 <> 0")
    found = {r.doc_id: r for r in score_texts(documents, training).collect()}
    counts = Counter(w for i, text, *_ in rows if i % 5 for w in [*WORD.findall(small(text)), None])
    total = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*WORD.findall(small(text)), None]
        assert found[i].n_tokens == len(tokens)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens))
        assert found[i].score <= 0
    # Blocks of the trie add up to the whole.
    blocks = {r.doc_id: r.score for r in score_texts(documents, training, block_grams=5000).collect()}
    assert all(blocks[i] == pytest.approx(found[i].score, rel=1e-5, abs=1e-5) for i in found)
    # Over all texts of one letter, the probabilities and that of longer texts sum to 1.
    letters = spark.createDataFrame([(i, chr(i)) for i in range(1, 128) if not 65 <= i <= 90], "doc_id long, text string")
    assert 0 < sum(10**r.score for r in score_texts(letters, training).collect()) < 1
    assert score_texts(none, none).count() == 0
    assert score_texts(documents, none).count() == len(rows)


@pytest.mark.parametrize("blocks", [3, 5])
def test_scores_do_not_depend_on_the_number_of_blocks(spark, documents, blocks):
    training = documents.where("doc_id % 5 <> 0")
    # Letters in an order that the training texts do not have, so that many are predicted from the byte before alone.
    rng = random.Random(9)
    unseen = spark.createDataFrame([(i, "".join(rng.choices("abcdeh xtw", k=60))) for i in range(40)], "doc_id long, text string")
    grams = gram_counts(training).count()
    size = grams // (blocks - 1)
    assert grams // size + 1 == blocks
    whole, split = ({r.doc_id: r.score for r in score_texts(unseen, training, block_grams=n).collect()} for n in (grams + 1, size))
    assert split == pytest.approx(whole, rel=1e-5)


def test_word_pieces_are_those_of_greedy_matching(spark, documents, rows):
    rng = random.Random(1)
    pieces = {"".join(rng.choices("abcde ", k=rng.randint(1, 4))).encode() for _ in range(200)}

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            word = word[max((k for k in range(1, 5) if word[:k] in pieces), default=1) :]
            count += 1
        return count

    found = {r.doc_id: r for r in count_tokens(documents.withColumnRenamed("lang", "n_tokens"), pieces).collect()}
    for i, text, *_ in rows:
        assert found[i].n_tokens == sum(greedy(b" " + w.encode()) for w in WORD.findall(text or ""))
    assert PieceCounter([]).count(b"abc") == 3


def test_leaks_are_found_with_other_numbers_names_and_units(spark, none):
    items = spark.createDataFrame([(1, "If Anna buys 12 apples for 3 dollars and gives 12 to Tom, how many are left over?"), (2, None), (3, "Two words")], "item_id long, text string")
    texts = [
        "So. If Peter buys 40 apples for 7 euros and gives 40 to Eve, how many are left over? Done.",
        "So. If Peter buys 40 apples for 7 euros and gives 41 to Eve, how many are left over? Done.",
        "Nothing of the kind. Two words are here.",
        None,
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_leaks(documents, items).collect()}
    assert found[0].coverage == 1 and found[0].changed_slots >= 3
    assert 2 not in found and 3 not in found
    assert 1 not in found or found[1].coverage < 1
    assert find_leaks(none, items).count() == 0 and find_leaks(documents, items.limit(0)).count() == 0


def test_leaks_are_found_in_small_letters_and_all_capitals(spark):
    question = "Mary gave John 5 apples. John gave Anna 2 apples. How many apples does John have?"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question, question.lower(), question.upper(), "So, " + question.lower().replace(". ", ".\n"), "mary gave john 5 apples and that was all."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.coverage, r.changed_slots) for r in find_leaks(documents, items).collect()} == {i: (1, 0) for i in range(4)}


def test_leaks_are_found_where_other_names_open_the_sentences(spark):
    items = ["Tom has 4 pens. Ann has 6 pens. Bob has 3 pens. Who has most?", "Tim sold 4 cups. Ann sold 6 cups. Tim sold 3 cups. Who sold most?"]
    texts = [
        "Sue has 4 pens. Max has 7 pens. Eva has 3 pens. Who has most?",
        "Sue sold 4 cups. Max sold 6 cups. Sue sold 3 cups. Who sold most?",
        "Sue sold 4 cups. Max sold 6 cups. Eva sold 3 cups. Who sold most?",
        "Most people own pens. Ann has many of them. Who has 4? Nobody here has 6 pens or more.",
    ]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {(r.doc_id, r.item_id): (r.coverage, r.changed_slots) for r in found.collect()}
    assert found[0, 0] == (1, 4) and found[1, 1] == (1, 2)
    # One name of the item cannot stand for two.
    assert found.get((2, 1), (0, 0))[0] < 1
    assert not {doc for doc, _ in found} & {3}


def test_packing_keeps_every_token_and_every_conflict_apart(documents, rows, none):
    found = pack_documents(documents, capacity=1000).toPandas()
    assert found.groupby("doc_id").n_tokens.sum().to_dict() == {i: len((text or "").encode()) + 1 for i, text, *_ in rows}
    assert found.groupby(["shard", "sequence"]).n_tokens.sum().max() <= 1000
    source = {i: s for i, _, _, s in rows}
    text = {i: t for i, t, *_ in rows}
    for _, sequence in found.groupby(["shard", "sequence"]):
        assert len({source[i] for i in sequence.doc_id}) == len({text[i] for i in sequence.doc_id}) == len(sequence)
    assert pack_documents(none).count() == 0


def test_near_copies_do_not_share_a_sequence(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(100))
    texts = [text, text.replace("word99", "changed"), "something else", None, None, " "]
    rows = [(i, t, "xx", f"s{i}") for i, t in enumerate(texts)]
    # The last id names two texts.
    spark.createDataFrame([*rows, (5, text + " end", "xx", "s6")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = pack_corpus(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3, 4, 5, 5]
    copies = [(r.shard, r.sequence) for r in found if r.n_tokens > 100]
    assert len(copies) == len(set(copies)) == 3
    assert len({(r.shard, r.sequence) for r in found if r.doc_id in (3, 4)}) == 2


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    # 7 and 6 open bins with 3 and 4 left; 3 fits the first best unless they share a bit.
    assert best_fit([7, 6, 3], [1, 2, 4], 10) == [0, 1, 0]
    assert best_fit([7, 6, 3], [1, 2, 1], 10) == [0, 1, 1]
    assert best_fit([7, 6, 3], [1, 2, 3], 10) == [0, 1, 2]


def test_languages_are_told_apart_on_texts_held_out(spark, none):
    rng = random.Random(5)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["ción", "que", "ado", "los"]}
    texts = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(20)), lang, "s") for i, lang in enumerate(["aa", "bb"] * 40)]
    documents = spark.createDataFrame([*texts, (98, None, "aa", "s"), (99, "123 ...", "bb", "s")], SCHEMA)
    profiles = learn_profiles(documents.where("doc_id < 40"))
    found = {r.doc_id: r for r in predict_language(documents, profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in texts)
    assert found[98].lang_pred == found[99].lang_pred == "und" and found[98].score == 0
    assert learn_profiles(none) == {}
    assert {r.lang_pred for r in predict_language(documents, {}).collect()} == {"und"}


def test_fingerprints_of_edited_texts(spark, documents, rows, none):
    found = {r.doc_id: r for r in fingerprint_edits(documents).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for (i, text, *_), (j, following, *_) in zip(order, order[1:] + order[:1], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        differ = (int(found[i].fingerprint, 16) ^ int(found[j].fingerprint, 16)).bit_count()
        assert found[i].near_next == pytest.approx(1 - differ / BITS)
    assert fingerprint_edits(none).count() == 0


def test_search_finds_every_fingerprint_within_the_radius(documents):
    bits = simhash(documents, ["doc_id"]).select("bits").distinct().cache()
    pairs = bits.crossJoin(bits.withColumnRenamed("bits", "other"))
    near = pairs.where(distance(pairs["bits"], pairs["other"]) <= 20).count()
    assert within_radius(bits, bits, 20).count() == near > bits.count()


def test_private_data_is_found_and_redacted(spark, none):
    """Addresses and numbers made up for the test."""
    texts = [
        "é mail a.b@c.example.org, card 4111 1111 1111 1111; not 4111 1111 1111 1112.",
        "host 10.0.0.256 no, 10.0.0.25 yes; call +1 (702) 555-0742 now",
        None,
        "",
        "1.2.3.4.5.6.7.8 and x@y and +12",
    ]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    spans = {r.doc_id: [(texts[r.doc_id][s.start : s.end], s.rank) for s in r.base] for r in find_private_data(documents).collect()}
    assert spans == {
        0: [("a.b@c.example.org", 0), ("4111 1111 1111 1111", 2)],
        1: [("10.0.0.25", 1), ("+1 (702) 555-0742", 3)],
        2: [],
        3: [],
        4: [("1.2.3.4", 1), ("5.6.7.8", 1)],
    }
    clean = {r.doc_id: r.text for r in redact(documents).collect()}
    assert clean[1] == "host 10.0.0.256 no, [IP] yes; call [PHONE] now" and clean[2] is None and clean[3] == ""
    assert find_private_data(none).count() == 0


def test_private_data_without_its_strict_form_is_found_and_dates_are_not(spark):
    """Addresses and numbers made up for the test."""
    found = {
        "office (702) 555-0742 or 030 / 1234567, thanks": ["(702) 555-0742", "030 / 1234567"],
        "write to ann.lee(at)host.org today": ["ann.lee(at)host.org"],
        "phone: 7025550199": ["7025550199"],
        "card 4111.1111.1111.1111 was used": ["4111.1111.1111.1111"],
        "+49 30 1234567 and 0049 30 7654321": ["+49 30 1234567", "0049 30 7654321"],
        "born 2024-03-15, moved 15.03.2021 - 18.03.2021": [],
        "version 10.4.12.3381 of 1990-2004": [],
        "order 1234567890 and 12 500 000 items": [],
        "we met (at) noon.Then it rained": [],
    }
    documents = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    texts = list(found)
    for r in find_private_data(documents).collect():
        assert [texts[r.doc_id][s.start : s.end] for s in r.spans] == found[texts[r.doc_id]]


def test_private_data_is_counted_by_kind(spark, tmp_path):
    """Addresses and numbers made up for the test."""
    texts = ["a@b.org c@d.org e@f.org", "call +1 (702) 555-0742", "10.0.0.1 and 10.0.0.2, mail a@b.org", "4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in locate_private_data(spark, str(tmp_path)).collect()}
    assert counts == {0: (3, 0, 0, 0), 1: (0, 0, 0, 1), 2: (1, 2, 0, 0), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}


def test_private_data_of_a_text_with_many_numbers(spark):
    """Numbers made up for the test; the text is longer than the blocks that matches are placed in."""
    numbers = [f"+49 30 {1_000_000 + i}" for i in range(3_000)]
    documents = spark.createDataFrame([(1, "é 🙂 " + " und ".join(numbers) + " é" * 3_000)], "doc_id long, text string")
    assert redact(documents).first().text == "é 🙂 " + " und ".join(["[PHONE]"] * len(numbers)) + " é" * 3_000
