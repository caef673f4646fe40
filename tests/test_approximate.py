"""Approximate queries against the exact counts, within their stated bounds."""

import pytest

from conftest import data_dir
from textstats.operators.approximate import approx_distinct_words, approx_top_words
from textstats.operators.text import word_occurrences
from textstats.plans import corpus


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(spark, folder):
    return {r.word: r.freq for r in corpus.word_frequencies(spark, folder).collect()}


def test_approx_top_words_within_bounds(spark, folder, exact):
    got = {r.word: r.freq for r in corpus.approx_top_words(spark, folder).collect()}
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c = ranked[min(200, len(ranked)) - 1]
    assert len(got) <= 200
    for word, freq in got.items():
        assert abs(freq - exact[word]) <= 0.0005 * n
        assert exact[word] >= c - 0.001 * n
    for word, freq in exact.items():
        if freq > c + 0.001 * n:
            assert word in got


def test_approx_top_words_error_bound_holds_with_few_tracked_words(spark):
    # More distinct words than tracked ones, so rare words are dropped.
    texts = [" ".join(f"w{(i * 7 + j) % 97}" for j in range(i % 13 + 1)) for i in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    occ = word_occurrences(df, stopwords=[])
    exact = {r.word: r["count"] for r in occ.groupBy("word").count().collect()}
    n = sum(exact.values())
    got = {r.word: r.freq for r in approx_top_words(occ, k=10, tracked=32).collect()}
    for word, freq in got.items():
        assert abs(freq - exact[word]) <= 3.5 * n / 32


def test_approx_vocabulary_size_within_five_percent(spark, folder, exact):
    got = corpus.approx_vocabulary_size(spark, folder).first().distinct_words
    assert abs(got - len(exact)) <= 0.05 * len(exact)


def test_approx_vocabulary_size_by_collection_within_five_percent(spark, folder):
    exact = {r.collection: r.n for r in corpus.word_frequencies_by_collection(spark, folder)
             .groupBy("collection").count().withColumnRenamed("count", "n").collect()}
    got = {r.collection: r.distinct_words for r in corpus.approx_vocabulary_size_by_collection(spark, folder).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n


def test_no_kept_token_gives_zero(spark):
    df = spark.createDataFrame([("the a",), (None,)], "text string")
    assert approx_distinct_words(word_occurrences(df, stopwords=["the", "a"])).first().distinct_words == 0


def test_approx_top_words_by_collection_within_bounds(spark, folder):
    exact = {}
    for r in corpus.word_frequencies_by_collection(spark, folder).collect():
        exact.setdefault(r.collection, {})[r.word] = r.freq
    got = {}
    for r in corpus.approx_top_words_by_collection(spark, folder).collect():
        got.setdefault(r.collection, {})[r.word] = r.freq
    assert set(got) == set(exact)
    for name, counts in exact.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c = ranked[min(200, len(ranked)) - 1]
        assert len(got[name]) == min(200, len(counts))
        for word, freq in got[name].items():
            assert abs(freq - counts[word]) <= 0.0005 * n
            assert counts[word] >= c - 0.001 * n
        for word, freq in counts.items():
            if freq > c + 0.001 * n:
                assert word in got[name]


def test_each_group_has_its_own_error_bound(spark):
    # More distinct words per group than tracked ones.
    rows = [(None if i % 5 == 0 else f"g{i % 3}", "top top top " + " ".join(f"w{(i * 7 + j) % 89}" for j in range(i % 5 + 1)))
            for i in range(500)]
    df = spark.createDataFrame(rows, "grp string, text string").repartition(4)
    occ = word_occurrences(df, stopwords=[])
    exact = {(r.grp, r.word): r["count"] for r in occ.groupBy("grp", "word").count().collect()}
    totals = {}
    for (g, _), n in exact.items():
        totals[g] = totals.get(g, 0) + n
    got = approx_top_words(occ, k=5, tracked=32, by=["grp"]).collect()
    assert {r.grp for r in got if r.word == "top"} == set(totals)
    for r in got:
        assert abs(r.freq - exact[(r.grp, r.word)]) <= 3.5 * totals[r.grp] / 32
    assert max(sum(1 for r in got if r.grp == g) for g in totals) <= 5
