"""The training-data operators on small made-up rows, against plain Python or the tokenizers library."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textstats.llm import (bpe, components, language, line_quality, packing, reply_trees, shards, simhash, site_style,
                           sketches, toxicity)

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "the of and river stone quick brown naïve über façade 42 it's they'll café red blue".split()
# Made up to be awkward: gaps, special tokens, case that changes length, runs without a space.
ODD = [None, "", " ", "\n\n", "a  b", " a\tb ", "<|endoftext|> x<|endoftext|>", "ΑΣ İstanbul ǅ ½ \x1cz", "a\0b",
       "aaaa" * 400, "日本語 テキスト 😀", "é don't WE'LL", "one"]


def texts(n, seed=1, longest=300):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=pick.randint(1, longest))) for _ in range(n)]


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="module")
def docs(spark):
    # Odd texts, a repeated row, a null id and a column that clashes with the operators' own names.
    rows = [(i, t, f"s{i}") for i, t in enumerate(ODD + texts(40))]
    return frame(spark, [*rows, rows[-1], (None, "no id", None)], "doc_id long, text string, size string").repartition(3)


def test_pieces_rebuild_every_document_and_fill_their_sequences(spark, docs):
    pieces = packing.pack(docs, BYTE_LEVEL, capacity=64).collect()
    tokenizer, got, sequences = Tokenizer.from_file(BYTE_LEVEL), collections.defaultdict(dict), collections.defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        got[p.doc_id].setdefault(p.start, ids)
        assert p.offset not in sequences[p.sequence_id]
        sequences[p.sequence_id][p.offset] = p.length
    for row in docs.distinct().collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        if row.doc_id != len(ODD) + 39:  # the repeated row may be cut in two ways
            assert sum((ids for _, ids in sorted(got[row.doc_id].items())), []) == expected
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts.items())] == [0, *np.cumsum([n for _, n in sorted(parts.items())])[:-1]]
        assert sum(parts.values()) in {1, 2, 4, 8, 16, 32, 64}


def test_closest_fill_equals_exhaustive_search():
    pick = random.Random(3)
    for _ in range(200):
        pieces = [pick.randint(1, 30) for _ in range(pick.randint(1, 9))]
        sums = {0}
        for n in pieces:
            sums |= {s + n for s in sums}
        used = packing.closest_fill(collections.Counter(pieces), 40)
        assert sum(n * times for n, times in used.items()) == max(s for s in sums if s <= 40)
        assert all(pieces.count(n) >= times for n, times in used.items())


def test_merge_rounds_equal_the_tokenizers_library(docs):
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    rows = bpe.decode(bpe.encode(docs, WORD_LEVEL), WORD_LEVEL).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.size == (None if row.doc_id is None else f"s{row.doc_id}")
    both = bpe.encode_and_decode(docs, WORD_LEVEL).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(map(repr, both)) == sorted(repr(r) for r in bpe.decode(
        bpe.encode(docs, WORD_LEVEL), WORD_LEVEL).select("doc_id", "token_ids", "decoded").collect())


def test_language_of_held_out_texts(spark):
    speech = {"en": "the cat sat with this dog and that bird", "de": "der hund und die katze sind nicht schnell",
              "fr": "le chat est avec les chiens dans une maison"}
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(speech[k].split(), k=12)), k) for i in range(60) for k in speech]
    rows = [(j, t, k) for j, (_, t, k) in enumerate(rows)]
    df = frame(spark, rows, "doc_id long, text string, lang string")
    model = language.learn(df.where("doc_id < 90"))
    got = language.identify(df.where("doc_id >= 90"), model).collect()
    assert all(r.language == r.lang and 0.5 < r.language_score <= 1 for r in got)
    odd = language.identify(frame(spark, [(1, None), (2, ""), (3, "12 !?")]), model).collect()
    assert {(r.language, r.language_score) for r in odd} == {("und", 0.0)}
    assert language.learn(df.limit(0)).languages == []


def test_sketches_estimate_and_merge(spark):
    a, b = [f"w{i}" for i in range(1500)], [f"w{i}" for i in range(500, 2000)]
    df = frame(spark, [(1, " ".join(a)), (2, " ".join(b)), (3, None), (4, "two words")]).withColumn(
        "sketch", sketches.sketch(F.col("text")))
    rows = {r.doc_id: r.sketch for r in df.collect()}
    assert len(rows[1]) == 128 and rows[3] == [] and len(rows[4]) == 1
    pair = spark.createDataFrame([(rows[1], rows[2])], "a array<long>, b array<long>").select(
        sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")),
        sketches.distinct_shingles(F.col("a"))).first()
    assert abs(pair[0] - 996 / 1996) < 0.15 and abs(pair[1] - 996 / 1496) < 0.2 and abs(pair[2] - 1496) < 450
    merged = sketches.merge(df.withColumn("all", F.lit(1)), ["all"]).first().sketch
    assert merged == sorted({h for s in rows.values() for h in s})[:128]


def test_formatted_branches_read_back(spark):
    # Made-up turns; the texts hold this and other templates' marks.
    rows = [("t", 1, None, "user", "<|turn|> </s>[INST] <\\| <|", 1.0), ("t", 2, 1, "assistant", "<|end|>é", 0.5),
            ("t", 3, 1, "assistant", None, 0.9), ("t", 4, 2, "user", "x", 0.1), ("u", 1, 9, None, "orphan", None),
            ("v", 1, 2, "user", "circle", 1.0), ("v", 2, 1, "user", "circle", 1.0), (None, 1, None, "user", "x", 1.0)]
    df = frame(spark, rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    out = reply_trees.format_trees(df, most=5)
    read = out.select("tree_id", "leaf_id", "branch", reply_trees.read_turns(F.col("formatted")).alias("turns"),
                      reply_trees.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    got = {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.loss) for r in read}
    first = ("user", "<|turn|> </s>[INST] <\\| <|")
    assert got == {("t", 1): ([first, ("assistant", "")], ""),
                   ("t", 2): ([first, ("assistant", "<|end|>é"), ("user", "x")], "<|end|>é"),
                   ("u", 1): ([("", "orphan")], "")}


def test_shards_balance_bytes_and_keep_equal_values_together(spark):
    pick = random.Random(7)
    rows = [(i, pick.randint(20, 200), v) for i in range(3000) for v in [pick.choice([None, 1, 5, pick.randint(0, 9999)])]]
    out = shards.assign(frame(spark, rows, "doc_id long, size long, value long"), ["value", "size"], 7).collect()
    total = collections.Counter()
    for r in out:
        total[r.shard] += r["size"]
    assert len(out) == 3000 and set(total) == set(range(7))
    assert max(total.values()) - min(total.values()) < 0.02 * sum(total.values()) / 7 + 400
    for shard in total:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))
    empty = frame(spark, [], "doc_id long, size long, value long")
    assert shards.assign(empty, ["value"], 7).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    assert len(rows) == docs.count() and all(r.fingerprint == prints[r.doc_id] for r in rows)
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2, 3)} == {0}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, distance):
    # Random fingerprints, and a crowd within a few bits of one of them.
    pick = random.Random(distance)
    values = {pick.getrandbits(64) for _ in range(150)}
    centre = pick.getrandbits(64)
    values |= {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for _ in range(300)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    links = simhash.near_links(frame(spark, [(v,) for v in signed], "fingerprint long"), distance)
    got = {r.node: r.root for r in components.components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (2, "A b  c d"), (3, "other text here now"), (3, "other text here now"), (4, None), (5, "")]
    kept = simhash.keep_one_each(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == ["doc_id", "text"]


def test_text_statistics_equal_plain_counts():
    for text in [*texts(20, 9, 60), "a b c d e f g h " * 3, "x\n\nx\n#*$ |\nx", "", "a " * 30]:
        words = text.split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [s for s in text.split("\n") if s.strip()]
        got = line_quality.statistics(text)
        assert got == line_quality.Statistics(len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                              len(lines) - len(set(lines)), len(again))


def test_quality_rules_tell_prose_from_boilerplate(spark):
    pick = random.Random(2)
    prose = ["\n".join(" ".join(pick.sample(WORDS, 9)) + "." for _ in range(5)) for _ in range(60)]
    junk = ["\n".join(" | ".join(pick.sample(WORDS, 9)) for _ in range(5)) for _ in range(60)]
    model = line_quality.fit([(t, 1) for t in prose[:40]] + [(t, 0) for t in junk[:40]])
    rows = list(enumerate(prose[40:] + junk[40:] + [None, "", "too short"]))
    got = {r.doc_id: r for r in line_quality.assess(frame(spark, rows), model).collect()}
    assert [i for i, r in sorted(got.items()) if r.kept] == list(range(20))
    assert got[0].line_labels == "ccccc" and got[25].line_labels == "bbbbb"
    assert [r.doc_id for r in line_quality.keep_good(frame(spark, rows), model).collect()] == list(range(20))


def test_toxic_sentences_are_found_from_document_labels(spark):
    pick, sample = random.Random(4), []
    for i in range(200):
        sentences = [" ".join(pick.choices(WORDS, k=6)) for _ in range(6)]
        if i % 4 == 0:
            sentences[pick.randint(0, 5)] += " you gronk"  # a made-up insult
        sample.append((". ".join(sentences), int(i % 4 == 0)))
    model = toxicity.fit(sample)
    text = "The red river. İt is a gronk! Blue stone"
    got = {r.doc_id: r for r in toxicity.score(frame(spark, [(1, text), (2, "The red river"), (3, None)]), model).collect()}
    (span,) = got[1].toxic_sentences
    assert got[1].toxicity > 0.5 and "gronk" in text[span.start:span.end] and "river" not in text[span.start:span.end]
    assert got[2].toxicity < 0.5 and got[3].toxicity < 0.5 and got[3].toxic_sentences == []
    assert toxicity.fit([]).weights == {}


def test_a_bounded_sample_keeps_the_share_of_each_class(spark):
    # Made-up texts: "GRR" is in 30 of 40 toxic ones and in 60 of 400 others, so two in three with it are fine.
    rows = [(i, "GRR" if i < 30 or 40 <= i < 100 else "calm words") for i in range(440)]
    docs = frame(spark, [*rows, (440, None)])
    labels = frame(spark, [(i, int(i < 40)) for i in range(450)], "doc_id long, toxic int")
    found = toxicity.score(docs.limit(1), toxicity.learn(docs, labels, per_class=40)).first()
    assert found.doc_id == 0 and 0.2 < found.toxicity < 0.5


def test_main_text_leaves_templates_out(spark):
    # Made-up pages of one site; the promo has no telling name and is the same everywhere.
    page = ("<html><head><title>t</title></head><body class='has-sidebar'><nav>menu</nav><header>site</header>"
            "<div class=x1>Join 500 readers</div><div class='text'><h1>Title {0}</h1><p>First &amp;\n <b>bold</b> {0}<p>Second"
            "<br>line {0}</div><div class='user-comments'>reader says</div><script>var a='<p>no</p>'</script>"
            "<form>mail</form><footer>foot</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format(f"n{i}")) for i in range(12)]
    rows += [(20, None, "<article>Only<div class=ad>Buy</div> this</article><p>outside"), (21, "x", None), (22, "http://b/", "")]
    got = {r.page_id: r.main_text for r in site_style.main_text(
        frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title n3\nFirst & bold n3\nSecond line n3"
    assert got[20] == "Only\nthis" and got[21] == got[22] == ""


def test_names_never_remove_the_article(spark):
    # Made-up pages: layout names around the article, a form around the page, and a promo with a neutral name.
    rows = [(0, None, "<div class='content with-sidebar'><article><p>Long story</article><div class=sidebar>side</div></div>"),
            (1, None, "<form id=form><nav>menu</nav><div><h1>Title</h1><p>Story told in a form</div></form>"),
            (2, None, "<div class=post><p>Short post here</div><div class=comments><article class=comment>Nice</article></div>"),
            (3, None, "<article><section id=related-work><p>Others</section><p>A <b class=notice>big</b> word</article>"),
            (4, None, "<head><title>t</title><body><div class=sidebar><article>Tale</article></div><div class=ad>Buy now!</div>")]
    rows += [(i, "http://few.example/", f"<body><div class=x1>Join 500 readers</div><div class=x2><p>Story {i}</div>")
             for i in range(10, 14)]
    got = {r.page_id: r.main_text for r in site_style.main_text(
        frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(5)] == ["Long story", "Title\nStory told in a form", "Short post here",
                                          "Others\nA big word", "Tale"]
    assert got[12] == "Story 12"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_much_copied_article_is_no_template(spark, tag):
    # Made-up pages of one site: 180 copies of a story that differ in an advert and a counter, and 20 other stories.
    page = "<body><div class=ad>Buy {0}</div><{1}><h1>{2}</h1><p>{2} is told here at some length</{1}><div class=x>{0}</div>"
    rows = [(i, "http://a.example/", page.format(i, tag, "The same story" if i < 180 else f"Story {i}")) for i in range(200)]
    got = {r.page_id: r.main_text for r in site_style.main_text(
        frame(spark, rows, "page_id long, url string, html string")).collect()}
    for i in (3, 190):
        title = "The same story" if i < 180 else f"Story {i}"
        assert got[i].startswith(f"{title}\n{title} is told here at some length")


def test_digests_are_of_the_real_output(docs):
    row = packing.pack(docs.where("doc_id = 12"), BYTE_LEVEL).withColumn("crc", F.crc32("token_ids")).first()
    assert row.crc == zlib.crc32(row.token_ids) and hashlib.sha256(row.token_ids).hexdigest()
