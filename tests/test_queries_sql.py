"""Each corpus and shared-table query against its DuckDB statement.

Runs on the sf0.01 folder and on the small folder with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from support import assert_matches_sql, duckdb_for
from conftest import data_dir
from textstats.plans import corpus, phrases, shared

CASES = [
    (corpus.word_frequencies, corpus.WORD_FREQUENCIES_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.length_by_initial, corpus.LENGTH_BY_INITIAL_SQL),
    (corpus.word_frequencies_by_collection, corpus.WORD_FREQUENCIES_BY_COLLECTION_SQL),
    (corpus.top_words_by_collection, corpus.TOP_WORDS_BY_COLLECTION_SQL),
    (corpus.length_by_initial_by_collection, corpus.LENGTH_BY_INITIAL_BY_COLLECTION_SQL),
    (corpus.file_term_counts, corpus.FILE_TERM_COUNTS_SQL),
    (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.corpus_summary, corpus.CORPUS_SUMMARY_SQL),
    (corpus.collection_summary, corpus.COLLECTION_SUMMARY_SQL),
    (corpus.top_words_by_day, corpus.TOP_WORDS_BY_DAY_SQL),
    (corpus.length_by_initial_by_file, corpus.LENGTH_BY_INITIAL_BY_FILE_SQL),
    (corpus.top_words_by_file, corpus.TOP_WORDS_BY_FILE_SQL),
    (corpus.length_by_initial_by_day, corpus.LENGTH_BY_INITIAL_BY_DAY_SQL),
    (corpus.frequency_spectrum, corpus.FREQUENCY_SPECTRUM_SQL),
    (corpus.word_length_histogram, corpus.WORD_LENGTH_HISTOGRAM_SQL),
    (corpus.daily_word_frequencies, corpus.DAILY_WORD_FREQUENCIES_SQL),
    (corpus.line_token_counts, corpus.LINE_TOKEN_COUNTS_SQL),
    (corpus.word_frequencies_deduplicated, corpus.WORD_FREQUENCIES_DEDUPLICATED_SQL),
    (corpus.normalize_lines, corpus.NORMALIZE_LINES_SQL),
    (corpus.word_occurrences_of_lines, corpus.WORD_OCCURRENCES_SQL),
    (corpus.token_features, corpus.TOKEN_FEATURES_SQL),
    (corpus.vocabulary_ranking, corpus.VOCABULARY_RANKING_SQL),
    (corpus.word_frequencies_no_stop_list, corpus.WORD_FREQUENCIES_NO_STOP_LIST_SQL),
    (corpus.word_frequencies_default_stop_list, corpus.WORD_FREQUENCIES_DEFAULT_STOP_LIST_SQL),
    (corpus.top_words_with_ties, corpus.TOP_WORDS_WITH_TIES_SQL),
    (corpus.read_stop_list, corpus.READ_STOP_LIST_SQL),
    (corpus.stop_list_lint, corpus.STOP_LIST_LINT_SQL),
    (corpus.stop_word_hits, corpus.STOP_WORD_HITS_SQL),
    (corpus.stop_list_effect, corpus.STOP_LIST_EFFECT_SQL),
    (corpus.stop_word_candidates, corpus.STOP_WORD_CANDIDATES_SQL),
    (shared.documents_word_frequencies, shared.DOCUMENTS_WORD_FREQUENCIES_SQL),
    (shared.documents_top_words, shared.DOCUMENTS_TOP_WORDS_SQL),
    (shared.documents_length_by_initial, shared.DOCUMENTS_LENGTH_BY_INITIAL_SQL),
    (shared.documents_top_words_by_lang, shared.DOCUMENTS_TOP_WORDS_BY_LANG_SQL),
    (shared.pages_top_words, shared.PAGES_TOP_WORDS_SQL),
    (shared.conversations_word_frequencies_by_role, shared.CONVERSATIONS_WORD_FREQUENCIES_BY_ROLE_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if request.param == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no test folder {request.param}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_for(folder)


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, con, query, sql):
    assert_matches_sql(query(spark, folder), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql, keys", [
    (phrases.keywords_by_file, phrases.KEYWORDS_BY_FILE_SQL, 2),
    (phrases.collocations, phrases.COLLOCATIONS_SQL, 1),
    (phrases.word_trends, phrases.WORD_TRENDS_SQL, 2),
])
def test_weighted_query_matches_sql(spark, scale, query, sql, keys):
    # Weights may differ in their last digits, so words tied in weight may swap places.
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    got = {r[:keys]: r for r in map(tuple, query(spark, folder).collect())}
    expected = {r[:keys]: r for r in duckdb_for(folder).execute(sql).fetchall()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key][-1] == (None if row[-1] is None else pytest.approx(row[-1], rel=1e-6, abs=1e-6))
