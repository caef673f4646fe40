"""Phrases, surges, misspellings and vocabulary figures, against plain Python on made-up rows."""

import collections
import datetime
import functools
import itertools
import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.operators import common_phrases
from textstats.operators.bursts import word_surges
from textstats.operators.common_phrases import longest_common_phrases
from textstats.operators.ranking import running_totals
from textstats.operators.spelling import likely_misspellings
from textstats.plans import vocabulary
from textstats.plans.corpus import collection_summary, word_frequencies_by_collection
from conftest import data_dir
from support import assert_matches_sql, duckdb_for


def text_lines(seed, files=12, lines=8, words="a b c d e f"):
    """Made-up files of few different words, with nulls, blank lines, punctuation and a repeated row."""
    pick = random.Random(seed)
    rows = []
    for f in range(files):
        for i in range(lines):
            line = pick.choice([" ", ", ", "-"]).join(pick.choices(words.split(), k=pick.randint(0, 9)))
            rows.append((f"file{f}", 100 * i, pick.choice([line.upper(), line, line, line, None])))
    return rows + [rows[0]]


def words_of(line):
    return "".join(c if c.isalnum() else " " for c in (line or "").lower()).split()


COLUMNS = "file_path string, byte_offset long, line string"


@pytest.mark.parametrize("percent", [15, 40])
def test_longest_common_phrases_equal_a_count_of_all_phrases(spark, percent):
    rows = text_lines(2, files=14, words="a b c")
    # Made up: a long notice in every other file.
    rows += [(f"file{f}", 5000, "x " + "one two three four five six seven eight nine ten " * 3 + str(f)) for f in range(0, 14, 2)]
    within = collections.defaultdict(set)
    for path, _, line in rows:
        words = words_of(line)
        for i, j in itertools.combinations(range(len(words) + 1), 2):
            if j - i >= 3:
                within[tuple(words[i:j])].add(path)
    common = {p: len(f) for p, f in within.items() if len(f) >= 2 and 100 * len(f) >= percent * 14}
    text = {p: f" {' '.join(p)} " for p in common}
    expected = {(" ".join(p), len(p), n) for p, n in common.items()
                if not any(len(q) > len(p) and text[p] in text[q] for q in common)}
    found = longest_common_phrases(spark.createDataFrame(rows, COLUMNS).repartition(3), percent=percent).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_files_are_counted_only_for_phrases_that_may_recur(spark):
    shared = [(F.xxhash64(F.lit("in every file")), 20), (F.xxhash64("id"), 20_000)]
    places = functools.reduce(DataFrame.union, [
        spark.range(n).select(phrase.alias("phrase"), (F.col("id") % 20).cast("string").alias("file_path")) for phrase, n in shared])
    enough = common_phrases._enough(20, 2, 50)
    kept = common_phrases._possible(places, enough)
    assert 20 <= kept.count() < 100
    assert [r.files for r in common_phrases._recurring(kept, F.col("phrase"), enough).collect()] == [20]


@pytest.mark.parametrize("slots", [1, 20])  # few slots are shared by many phrases
def test_common_phrases_in_lines_without_a_file_or_text(spark, monkeypatch, slots):
    monkeypatch.setattr(common_phrases, "SLOTS_LOG2", slots)
    rows = [(None, 0, "a b c"), ("x", 0, "A, b c"), ("x", 0, "A, b c"), ("x", 9, "d e f"), ("x", 9, "d e f"), ("y", 0, None), ("z", 0, "")]
    found = longest_common_phrases(spark.createDataFrame(rows, COLUMNS), percent=50).collect()
    assert [tuple(r) for r in found] == [("a b c", 3, 2)]


def test_common_phrases_keep_lines_as_text_and_only_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr("textstats.operators.common_phrases.materialize", lambda df: kept.append(df.dtypes) or df.checkpoint())
    longest_common_phrases(spark.createDataFrame(text_lines(6), COLUMNS)).collect()
    assert [dict(types).get("text") for types in kept if "line" in dict(types)] == ["string"]


def one_edit_apart(a, b):
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return a != b and b in {x + y[1:] for x, y in cuts if y} | {x + c + y[1:] for x, y in cuts if y for c in letters} | {
        x + c + y for x, y in cuts for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}


def test_misspellings_equal_a_comparison_of_all_words(spark):
    pick = random.Random(4)
    words = {"".join(pick.choices("abc", k=pick.randint(3, 6))) for _ in range(250)} | {"ab1c", "abcd", "abdc"}
    counts = {w: int(10 ** pick.uniform(0, 4)) for w in sorted(words)}
    found = {r.word: r for r in likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, freq long")).collect()}
    usable = [w for w in counts if len(w) >= 4 and w.isalpha()]
    for word in usable:
        near = [o for o in usable if counts[o] >= 10 * counts[word] and one_edit_apart(word, o)]
        assert (word in found) == bool(near)
        if near:
            best = min(near, key=lambda o: (-counts[o], o))
            assert tuple(found.pop(word)) == (word, counts[word], best, counts[best])
    assert not found


def surges_by_trying_all(days, total, n):
    """The least cost over all labellings, for few days: cost, and the runs of the best one."""
    p, best = sum(r for r, _ in days) / total, None
    cost = [[-r * math.log(q) - (d - r) * math.log(1 - q) for r, d in days] for q in (p, 2 * p)]
    for labels in itertools.product((0, 1), repeat=len(days)):
        starts = sum(b > a for a, b in zip((0, *labels), labels))
        value = sum(cost[b][i] for i, b in enumerate(labels)) + starts * math.log(n)
        best = min(best or (value, labels), (value, labels))
    runs, labels = [], best[1]
    for i, b in enumerate(labels):
        if b and (not i or not labels[i - 1]):
            runs.append([i, i, 0, 0.0])
        if b:
            runs[-1][1] = i
            runs[-1][2] += days[i][0]
            runs[-1][3] += cost[0][i] - cost[1][i]
    return runs


def test_surges_equal_the_cheapest_of_all_labellings(spark):
    pick, start = random.Random(6), datetime.date(2026, 1, 1)
    counts = {w: [pick.choice([0, 0, 1, 2, 15]) for _ in range(9)] for w in "abcdefgh"}
    counts["rare"], counts["common"] = [0, 0, 1, *[0] * 6], [900] * 9
    totals = [sum(c[i] for c in counts.values()) for i in range(9)]
    rows = [(start + datetime.timedelta(2 * i), w, c[i]) for w, c in counts.items() for i in range(9) if c[i]]
    found = collections.defaultdict(list)
    for r in word_surges(spark.createDataFrame([*rows, (None, "a", 5)], "day date, word string, freq long")).collect():
        found[r.word].append(((r.first_day - start).days // 2, (r.last_day - start).days // 2, r.freq, r.weight))
    assert found
    for word, c in counts.items():
        expected = surges_by_trying_all(list(zip(c, totals)), sum(totals), 9) if word != "common" else []
        assert [r[:3] for r in sorted(found[word])] == [tuple(r[:3]) for r in expected]
        assert [r[3] for r in sorted(found[word])] == pytest.approx([r[3] for r in expected])


def test_running_totals_over_many_partitions(spark):
    rows = [(i, i % 7) for i in range(500)]
    df = spark.createDataFrame(random.Random(1).sample(rows, 500), "at long, n long").repartition(7)
    got = running_totals(df, "at", {"n": "so_far"}).collect()
    assert {r["at"]: r.so_far for r in got} == {i: sum(j % 7 for j in range(i + 1)) for i in range(500)}
    assert running_totals(df.limit(0), "at", {"n": "so_far"}).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vocabulary_growth_equals_sql(spark, scale):
    assert_matches_sql(vocabulary.vocabulary_growth(spark, data_dir(scale)), duckdb_for(data_dir(scale)),
                       vocabulary.VOCABULARY_GROWTH_SQL)


def test_line_lengths_stay_within_their_error(spark):
    folder = data_dir("sf0.01")
    lengths = collections.defaultdict(list)
    for name, length in duckdb_for(folder).execute(
            "SELECT collection, length(line) FROM corpus_lines WHERE line IS NOT NULL").fetchall():
        lengths[name].append(length)
    found = vocabulary.line_length_quantiles(spark, folder).collect()
    assert len(found) == 7 * len(lengths)
    for r in found:
        all_of, n = lengths[r.collection], len(lengths[r.collection])
        assert r.length in all_of
        if r.percent in (0, 100):
            assert r.length == (min(all_of) if r.percent == 0 else max(all_of))
        assert 100 * sum(x < r.length for x in all_of) <= (r.percent + 1) * n
        assert 100 * sum(x <= r.length for x in all_of) >= (r.percent - 1) * n


def test_shared_vocabulary_stays_within_its_error(spark):
    folder = data_dir("sf0.01")
    rows = vocabulary.shared_vocabulary(spark, folder).collect()
    names = sorted(r.collection for r in collection_summary(spark, folder).collect())
    assert sorted((r.collection, r.other_collection) for r in rows) == list(itertools.combinations(names, 2))
    words = collections.defaultdict(set)
    for name, word in word_frequencies_by_collection(spark, folder).select("collection", "word").collect():
        words[name].add(word)
    for r in rows:
        one, two = words[r.collection], words[r.other_collection]
        assert abs(r.shared_words - len(one & two)) <= 0.02 * len(one | two)
