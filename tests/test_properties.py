"""Properties of the jobs on generated texts, checked against plain Python."""

import collections
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textstats.operators import summary
from textstats.operators.ranking import sort_by_frequency, top_k
from textstats.operators.text import normalize_text, split_words, tokenize
from textstats.plans import jobs

TOKEN = re.compile("[a-z0-9]+")
ALPHABET = st.sampled_from(list("abcxyzABCXYZ0129 _-'.,;\t\r\nçñßÉ你ΣKİ 😀"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=40)), min_size=1, max_size=12)
STOPS = st.lists(st.sampled_from(["a", "b", "abc", "x", "0", "A", "abc ", "", None]), max_size=5)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_counts(texts, stop):
    stop = {s for s in stop if s is not None}
    counts = collections.Counter()
    for text in texts:
        if text is not None:
            counts.update(t for t in TOKEN.findall(text.lower()) if t not in stop)
    return counts


def frame(spark, texts, parts=1):
    return spark.createDataFrame([(t,) for t in texts], "text string").repartition(parts)


@SETTINGS
@given(texts=TEXTS, stop=STOPS)
def test_counts_equal_plain_python(spark, texts, stop):
    got = {r.word: r.freq for r in jobs.word_frequencies(frame(spark, texts, 3), stopwords=stop).collect()}
    assert got == dict(python_counts(texts, stop))


@SETTINGS
@given(texts=TEXTS)
def test_fused_and_staged_tokenizers_agree(spark, texts):
    df = frame(spark, texts)
    fused = sorted(r.word for r in tokenize(df).collect())
    staged = sorted(r.word for r in split_words(normalize_text(df)).collect())
    assert fused == staged


@SETTINGS
@given(texts=TEXTS, stop=STOPS)
def test_both_stop_list_forms_agree(spark, texts, stop):
    df = frame(spark, texts)
    as_list = sorted(map(tuple, jobs.word_frequencies(df, stopwords=stop).collect()))
    table = spark.createDataFrame([(s,) for s in stop], "word string")
    as_frame = sorted(map(tuple, jobs.word_frequencies(df, stopwords=table).collect()))
    assert as_list == as_frame


@SETTINGS
@given(texts=TEXTS)
def test_results_do_not_depend_on_partitioning(spark, texts):
    one = sorted(map(tuple, jobs.length_by_initial(frame(spark, texts, 1), stopwords=[]).collect()))
    many = sorted(map(tuple, jobs.length_by_initial(frame(spark, texts, 5), stopwords=[]).collect()))
    assert one == many


@SETTINGS
@given(texts=TEXTS, k=st.integers(1, 6))
def test_top_k_is_a_prefix_of_the_frequency_order(spark, texts, k):
    counts = jobs.word_frequencies(frame(spark, texts, 2), stopwords=[])
    ordered = [(r.word, r.freq) for r in sort_by_frequency(counts).collect()]
    best = [(r.word, r.freq) for r in top_k(counts, k).orderBy("position").collect()]
    assert best == ordered[:k]


@SETTINGS
@given(texts=st.lists(st.text(st.sampled_from(list("abcXYZ 019.,")), max_size=30), min_size=1, max_size=8))
def test_letter_case_does_not_matter(spark, texts):
    lower = jobs.word_frequencies(frame(spark, texts), stopwords=[]).collect()
    upper = jobs.word_frequencies(frame(spark, [t.upper() for t in texts]), stopwords=[]).collect()
    assert sorted(map(tuple, lower)) == sorted(map(tuple, upper))


@SETTINGS
@given(texts=TEXTS)
def test_a_text_counts_the_same_split_at_line_breaks(spark, texts):
    whole = [t for t in texts if t is not None]
    lines = [line for t in whole for line in re.split("\r\n|\r|\n", t)]
    a = sorted(map(tuple, jobs.word_frequencies(frame(spark, whole or [None]), stopwords=[]).collect()))
    b = sorted(map(tuple, jobs.word_frequencies(frame(spark, lines or [None]), stopwords=[]).collect()))
    assert a == b


# Distinct lines, each under a key that may be null, written 1 to 4 times.
KEYED_LINES = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["f1", "f2"])),
                                 st.one_of(st.none(), st.integers(0, 3)),
                                 st.one_of(st.none(), st.text(ALPHABET, max_size=30)),
                                 st.integers(1, 4)),
                       min_size=1, max_size=10, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(lines=KEYED_LINES, stop=STOPS)
def test_repeated_keys_count_once(spark, lines, stop):
    rows = [(f, o, t) for f, o, t, copies in lines for _ in range(copies)]
    df = spark.createDataFrame(rows, "file string, offset long, text string").repartition(3)
    got = jobs.word_frequencies_once_per_key(df, ["file", "offset"], "text", stop)
    assert {r.word: r.freq for r in got.collect()} == dict(python_counts([t for _, _, t, _ in lines], stop))


@SETTINGS
@given(texts=TEXTS, stop=STOPS)
def test_joined_and_inlined_stop_lists_give_the_same_summaries(spark, texts, stop):
    df = spark.createDataFrame([(f"f{i % 3}", t) for i, t in enumerate(texts)], "file string, text string")
    df, listed = df.repartition(2), spark.createDataFrame([(w,) for w in stop], "w string")
    for by in ([], ["file"]):
        inline = summary.corpus_summary(df, "text", stop, by=by, file_col="file")
        joined = summary.corpus_summary(df, "text", listed, by=by, file_col="file")
        assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))
    inline = summary.line_token_counts(df, "text", stop, keep=["file", "text"])
    joined = summary.line_token_counts(df, "text", listed, keep=["file", "text"])
    assert sorted(map(repr, inline.collect())) == sorted(map(repr, joined.collect()))


GROUPED_TEXTS = st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                                   st.one_of(st.none(), st.text(ALPHABET, max_size=40))),
                         min_size=1, max_size=12)


@SETTINGS
@given(rows=GROUPED_TEXTS, stop=STOPS, k=st.integers(1, 4))
def test_grouped_jobs_equal_plain_python_per_group(spark, rows, stop, k):
    df = spark.createDataFrame(rows, "grp string, text string").repartition(3)
    expected = {g: python_counts([t for h, t in rows if h == g], stop) for g in {g for g, _ in rows}}
    counts = {}
    for r in jobs.word_frequencies(df, "text", stop, by=["grp"]).collect():
        counts.setdefault(r.grp, {})[r.word] = r.freq
    assert counts == {g: dict(c) for g, c in expected.items() if c}
    best = {}
    for r in jobs.top_words(df, "text", stop, k=k, by=["grp"]).orderBy("grp", "position").collect():
        best.setdefault(r.grp, []).append((r.position, r.word, r.freq))
    ranked = {g: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k] for g, c in expected.items() if c}
    assert best == {g: [(i + 1, w, f) for i, (w, f) in enumerate(top)] for g, top in ranked.items()}
    means = {(r.grp, r.first_char): r.avg_len for r in jobs.length_by_initial(df, "text", stop, by=["grp"]).collect()}
    want = {}
    for g, c in expected.items():
        for initial in {w[0] for w in c}:
            words = [(w, n) for w, n in c.items() if w[0] == initial]
            want[(g, initial)] = float(f"{sum(len(w) * n for w, n in words) / sum(n for _, n in words):.2f}")
    assert means == want
