"""Physical plans: JVM-only work, pruned scans, partial aggregates and bounded top-k."""

import collections
import contextlib
import io

import pytest

from conftest import data_dir
from textstats.plans import corpus, jobs, phrases, shared

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize("query", [
    corpus.word_frequencies, corpus.top_words, corpus.length_by_initial, corpus.top_words_by_collection,
    corpus.corpus_summary, corpus.file_term_counts, corpus.line_token_counts, corpus.daily_word_frequencies,
    shared.documents_top_words, shared.documents_top_words_by_lang, corpus.approx_top_words,
    corpus.approx_top_words_by_collection,
])
def test_no_row_goes_through_python(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_the_text_column(spark, folder):
    plan = plan_of(corpus.word_frequencies(spark, folder))
    assert "ReadSchema: struct<line:string>" in plan


def test_stop_list_filter_is_pushed_to_its_scan(spark, folder):
    plan = plan_of(corpus.word_frequencies(spark, folder))
    assert "PushedFilters: [IsNotNull(list_name), EqualTo(list_name,core), IsNotNull(entry)]" in plan


def test_small_stop_list_is_broadcast(spark, folder):
    plan = plan_of(corpus.word_frequencies(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_counts_aggregate_before_the_shuffle(spark, folder):
    plan = plan_of(corpus.word_frequencies(spark, folder))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(word")


def test_means_shuffle_only_sums_per_first_character(spark, folder):
    for query, keys in ((corpus.length_by_initial, 1), (corpus.length_by_initial_by_collection, 2)):
        plan = plan_of(query(spark, folder))
        exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
        assert exchanges and all("word" not in line and "first_char" in line for line in exchanges)
        assert "partial_sum" in plan


def test_top_words_take_ordered_rows_per_partition(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(corpus.top_words(spark, folder))


def test_grouped_top_words_limit_each_group_before_the_shuffle(spark, folder):
    plan = plan_of(corpus.top_words_by_collection(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    partial = plan.index("row_number(), 200, Partial")
    assert partial > plan.index("Exchange hashpartitioning(collection")


def test_python_list_becomes_a_hash_set(spark):
    df = spark.createDataFrame([("a b c",)], "text string")
    plan = plan_of(jobs.word_frequencies(df, stopwords=[f"w{i}" for i in range(20)]))
    assert "INSET" in plan


@pytest.mark.parametrize("query", [corpus.corpus_summary, corpus.collection_summary, corpus.line_token_counts])
def test_summaries_tokenize_once_and_never_multiply_rows(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "Expand" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_a_common_word_is_counted_before_the_stop_list_is_joined(spark, folder):
    # Only a list small enough to broadcast is looked up token by token.
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(corpus.word_frequencies(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plan.index("LeftAnti") < plan.index("partial_count")


@pytest.mark.parametrize("most", [1, 3, 100])  # no word, one word or every word is common
def test_only_rows_of_rare_words_are_moved_to_count_files(spark, most):
    words = {"x": "abc", "y": "ab", "z": "a", None: "ad"}
    rows = [(path, word, 2) for path in words for word in words[path]]
    terms = spark.createDataFrame(rows, "file_path string, word string, freq long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # so that only what is always small is broadcast
    try:
        found = phrases._with_files(terms, most)
        plan = plan_of(found)
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1
    assert collections.Counter((r.file_path, r.word, r.freq, r.files) for r in found.collect()) == collections.Counter(
        (*row, sum(row[1] in other for other in words.values())) for row in rows)
