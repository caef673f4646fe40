"""Spelling variants, source divergence, text probabilities, shards and packing, on small made-up rows."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from textstats.llm import (bit_mixing, line_quality, packing, shards, site_style, spelling, term_audit,
                           toxicity)

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near(a, b):
    """One inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(2)
    made = {"".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(220)} | {"aaaaaa", "aaaaaaa", "bbbbbbé"}
    counts = {w: int(5 ** pick.uniform(0, 4)) for w in sorted(made)} | {"q" * 6: 5, "q" * 7: 30, "q" * 8: 200}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")]
    found = {r.word: r for r in spelling.variants(spark.createDataFrame(rows, "word string, n string").repartition(5)).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms = {}
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if near(w, o))
        forms[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        assert found[w].n == n and found[w].n_near == len(others) and found[w].form == forms[w]
        assert found[w].form_n == (words[forms[w]] if forms[w] else None)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root
    assert len(found) == len(words) and any(forms[f] for f in forms.values() if f)
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []


def test_pointer_sort_orders_words_like_a_plain_sort():
    pick = random.Random(3)
    words = [bytes(pick.choices(b"ab\xc3\xa9", k=pick.randint(1, 30))) for _ in range(400)] + [b"a" * 8, b"a" * 16, b"a" * 9] * 3
    text = np.frombuffer(b"\0".join(words), np.uint8)
    length = np.array([len(w) for w in words])
    at = np.cumsum(np.r_[0, length[:-1] + 1])
    rank = term_audit.sort_pointers(text, at, length)
    assert rank.tolist() == [sum(o < w for o in words) for w in words]


def test_divergence_equals_exact_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(term_audit, "SLICE_BYTES", 500)
    monkeypatch.setattr(term_audit, "CELLS", 20)
    pick = random.Random(5)
    vocabulary = "the The river stone-age naïve ünder internationally internationale 42nd a".split()
    rows = [(i, pick.choice([None, "", " ".join(pick.choices(vocabulary, k=pick.randint(1, 40)))]),
             pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "s3", None])) for i in range(300)]
    rows += [(1000, "…", "xx", "s1"), (1001, None, "xx", "s2"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    got = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in term_audit.divergence(docs, least_documents=20, listed=3).collect()}

    counts, within, groups = collections.defaultdict(collections.Counter), collections.defaultdict(set), set()
    for i, (_, text, lang, source) in enumerate(rows):
        group = (lang or "", source or "")
        groups.add(group)
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            counts[group][term] += 1
            counts[group[0]][term] += 1
            within[group[0], term].add(i)
    expected = {}
    for lang, source in groups:
        kept = [t for (g, t), docs_with in within.items() if g == lang and len(docs_with) >= 20]

        def share(key, term):
            total = sum(counts[key][t] for t in kept)
            return 1 + 10 ** 9 * (counts[key][term] + 5) // (total + 5 * len(kept))

        pairs = {o: sum(abs(share((lang, source), t) - share((lang, o), t)) for t in kept)
                 for g, o in groups if g == lang and o != source}
        more = {t: share((lang, source), t) - share(lang, t) for t in kept if counts[lang, source][t]}
        for part, values, most in (("pair", pairs, None), ("term", {t: v for t, v in more.items() if v > 0}, 3)):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
            for rank, item in enumerate(ranked[:most], 1):
                expected[lang, source, part, item] = values[item], rank
    assert got == expected and len({k[2] for k in got}) == 2
    assert term_audit.divergence(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def chatter(spark):
    pick = random.Random(8)
    speech = ["the cat sat with this dog and that bird over there", "der hund und die katze sind nicht sehr schnell heute"]
    rows = [(i, " ".join(pick.choices(speech[i % 2].split(), k=40)).capitalize(), f"s{i}") for i in range(200)]
    odd = [(900, None, "s"), (901, "", "s"), (902, " \t\n", "s"), (903, "x" * 5000, "s"), (903, "x" * 5000, "s"), (904, "a\0b é", "s")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, score string").repartition(3)


def test_probabilities_beat_word_counts_and_counts_are_exact(spark, chatter, monkeypatch):
    monkeypatch.setattr(bit_mixing, "FREQUENT_WORDS", 7)  # so that most words are looked up by the join
    taught = chatter.where("doc_id % 5 != 1")
    model = bit_mixing.learn(taught)
    out = bit_mixing.score(chatter, model).collect()
    counts = collections.Counter()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]

    for row in taught.collect():
        counts.update(tokens(row.text))
    texts = {r.doc_id: r.text for r in chatter.collect()}
    assert len(out) == 206 and model.tokens == sum(counts.values()) and model.kinds == len(counts)
    for r in out:
        found = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (model.tokens + len(counts) + 1)) for t in found)
        assert r.n_tokens == len(found) and r.n_known == sum(counts[t] > 0 for t in found)
        assert r.base_score == pytest.approx(base) and r.score < 0
    unseen = [r for r in out if r.doc_id % 5 == 1 and r.doc_id < 900]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_next_byte_probabilities_add_up_to_one(spark, chatter):
    mixer = bit_mixing.learn(chatter).mixer
    before = int.from_bytes(b"the c", "big") << 8
    found = np.array([before | byte for byte in range(256)], np.uint64)
    assert np.exp(mixer.log_probability(found)).sum() == pytest.approx(1)


def test_no_text_teaches_nothing_but_can_be_scored(spark, chatter):
    nothing = bit_mixing.learn(chatter.limit(0))
    assert nothing.tokens == 0 and bit_mixing.score(chatter.limit(3), nothing).count() == 3
    assert bit_mixing.score(chatter.limit(0), nothing).collect() == []


def test_equal_groups_share_a_shard_among_a_thousand(spark):
    pick = random.Random(9)
    rows = [(i, pick.randint(60, 66), g % 7, g, "own", "own") for i in range(9000) for g in [i if i % 3 else -1 - i // 6]]
    columns = "doc_id long, size long, value long, `group` long, keys string, shard string"
    out = shards.assign(spark.createDataFrame(rows, columns), ["value"], 1000, group_col="group").collect()
    found = collections.defaultdict(set)
    for r in out:
        found[r.group].add(r.shard)
    assert len(out) == 9000 and all(len(s) == 1 for s in found.values())
    assert {r["keys"] for r in out} == {"own"} and len({r.shard for r in out}) > 900
    heavy = spark.createDataFrame([(i, 10, 1) for i in range(1000)], "doc_id long, size long, text long")
    sizes = collections.Counter(r.shard for r in shards.assign(heavy, ["text"], 4, group_col="text").collect())
    assert len(sizes) == 4 and max(sizes.values()) < 270


def test_nul_characters_are_encoded_with_an_empty_and_a_filled_cache():
    tokenizer, encoder, pick = Tokenizer.from_file(BYTE_LEVEL), packing.StretchEncoder(BYTE_LEVEL), random.Random(1)
    texts = ["\0", "\0 a", "a\0", " \0", *["".join(pick.choices("ab \0", k=6)) for _ in range(200)]]
    for text in itertools.chain(texts, texts):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_templates_with_neutral_names_go_by_their_importance(spark):
    pick = random.Random(4)
    words = "river stone quick brown fox garden window paper".split()
    said = [" ".join(pick.choices(words, k=30)) for _ in range(12)]
    # Made up: no tag or name tells what is the menu, the text or the small print. The advert is one of three.
    html = [f"<body><div class=a>Home About Contact</div><div class=b>{text}</div><div class=c>Buy {i % 3}</div>"
            f"<div class=d>All rights reserved</div></body>" for i, text in enumerate(said)]
    pages = spark.createDataFrame([(i, f"https://one.invalid/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.main_text for r in site_style.main_text(pages).collect()} == dict(enumerate(said))


def test_endless_comments_are_hidden_and_deep_pages_stay_small():
    assert site_style.Page("<p>said</p><!-- never <p>ends</p>").main_text(set()) == "said"
    page = site_style.Page("<div>" * 5000 + "deep")
    assert page.main_text(set()) == "deep" and sum(map(len, page.parents)) < 100_000


def test_models_learned_from_tables_equal_those_from_texts(spark):
    pick = random.Random(12)
    words, junk = "river stone quick brown fox garden".split(), ["$$ BUY !!!", "* * *", "click | here"]
    # Made up: "gronk" stands for an insult. Every tenth document is long enough for several runs of lines.
    texts = [" ".join(pick.choices(words + ["gronk"] * (i % 2), k=30)) + ".\n" +
             "\n".join(pick.choices(junk if i % 2 else words, k=80 if i % 10 < 2 else 3)) for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([*((i, i % 2) for i in range(92)), (3, 1), (None, 1), (5, None), (200, 0)],
                                   "doc_id long, label int")
    sample = [*((text, i % 2) for i, text in enumerate(texts)), ("", 1)]
    assert line_quality.learn(docs, labels, label_col="label") == line_quality.fit(sample)
    learned, fitted = toxicity.learn(docs, labels, label_col="label"), toxicity.fit(sample)
    assert learned == fitted and learned.weights["gronk"] > 0
    assert toxicity.learn(docs.limit(0), labels, label_col="label") == toxicity.fit([])
    assert line_quality.learn(docs.limit(0), labels, label_col="label") == line_quality.fit([])
