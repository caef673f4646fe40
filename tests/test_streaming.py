"""Streaming jobs on small made-up batches of lines landing in a folder."""

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from textstats.streaming import jobs as sj
from textstats.streaming.results import ResultsTable
from textstats.streaming.sources import table_stream, text_stream

SCHEMA = "line string, written_at timestamp"
ONCE = {"availableNow": True}
TOKEN = re.compile("[a-z0-9]+")


def land(spark, folder, rows):
    df = spark.createDataFrame(rows, "line string, written_at string")
    df = df.withColumn("written_at", F.to_timestamp("written_at"))
    df.coalesce(1).write.mode("append").parquet(folder)


def counts_of(lines, stop=()):
    c = collections.Counter()
    for line in lines:
        if line is not None:
            c.update(t for t in TOKEN.findall(line.lower()) if t not in stop)
    return c


def run(query):
    query.awaitTermination()
    assert query.exception() is None


BATCHES = [
    [("The dog and the fox", None), ("dog dog", None)],
    [("A fox, a FOX", None), (None, None), ("", None)],
    [("dogs and cats", None), ("the cat", None), ("dogs and cats", None)],
]


@pytest.fixture()
def folders(scratch):
    return {name: os.path.join(scratch, name) for name in ("landing", "results", "ckpt", "watched")}


def test_running_counts_after_every_batch(spark, folders):
    results = sj.word_counts_table(spark, folders["results"])
    seen = []
    for batch in BATCHES:
        land(spark, folders["landing"], batch)
        seen.extend(line for line, _ in batch)
        stream = table_stream(spark, folders["landing"], SCHEMA, max_files_per_trigger=1)
        run(sj.start_word_frequencies(stream, results, folders["ckpt"], "line", ["the", "a"], ONCE))
        got = {r.word: r.freq for r in results.latest_per_key(["word"]).collect()}
        assert got == dict(counts_of(seen, {"the", "a"}))


def test_top_words_follow_the_counts(spark, folders):
    results = sj.top_words_table(spark, folders["results"])
    seen = []
    for batch in BATCHES:
        land(spark, folders["landing"], batch)
        seen.extend(line for line, _ in batch)
        stream = table_stream(spark, folders["landing"], SCHEMA)
        run(sj.start_top_words(stream, results, folders["ckpt"], "line", [], k=3, trigger=ONCE))
        ranked = sorted(counts_of(seen).items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        got = [(r.position, r.word, r.freq) for r in results.latest_snapshot().orderBy("position").collect()]
        assert got == [(i + 1, w, f) for i, (w, f) in enumerate(ranked)]


def test_means_come_from_sums_not_from_rounded_means(spark, folders):
    results = sj.length_table(spark, folders["results"])
    land(spark, folders["landing"], [("bbbb " * 7, None)])
    land(spark, folders["landing"], [("bbbbb", None)])
    stream = table_stream(spark, folders["landing"], SCHEMA, max_files_per_trigger=1)
    run(sj.start_length_by_initial(stream, results, folders["ckpt"], "line", [], ONCE))
    assert [tuple(r) for r in results.latest_snapshot().collect()] == [("b", 4.12)]


def test_late_rows_revise_their_hour(spark, folders):
    results = sj.hourly_table(spark, folders["results"])
    land(spark, folders["landing"], [("early word", "2026-01-01 10:15:00"), ("no stamp", None)])
    land(spark, folders["landing"], [("later", "2026-01-03 09:00:00")])
    land(spark, folders["landing"], [("word", "2026-01-01 10:59:59")])
    stream = table_stream(spark, folders["landing"], SCHEMA, max_files_per_trigger=1)
    run(sj.start_hourly_word_frequencies(stream, results, folders["ckpt"], "written_at", "line", [],
                                         trigger=ONCE))
    got = {(str(r.window_start), r.word): r.freq for r in results.latest_per_key(["window_start", "word"]).collect()}
    assert got == {("2026-01-01 10:00:00", "early"): 1, ("2026-01-01 10:00:00", "word"): 2,
                   ("2026-01-03 09:00:00", "later"): 1}


def test_restarts_neither_lose_nor_repeat_rows(spark, folders):
    results = sj.word_counts_table(spark, folders["results"])
    for batch in BATCHES:
        land(spark, folders["landing"], batch)
    stream = table_stream(spark, folders["landing"], SCHEMA, max_files_per_trigger=1)

    def start(trigger):
        return sj.start_word_frequencies(stream, results, folders["ckpt"], "line", [], trigger)

    first = start({"processingTime": "0 seconds"})
    while results.last_committed() is None:
        first.awaitTermination(0.1)
    first.stop()
    start({"processingTime": "0 seconds"}).stop()
    run(start(ONCE))
    got = {r.word: r.freq for r in results.latest_per_key(["word"]).collect()}
    assert got == dict(counts_of([line for batch in BATCHES for line, _ in batch]))


def test_a_replayed_batch_is_applied_once(spark, folders):
    table = ResultsTable(spark, folders["results"], sj.COUNTS_SCHEMA)
    rows = spark.createDataFrame([("dog", 2)], "word string, freq long")
    table.write(rows, 0)
    table.write(rows, 0)
    assert [tuple(r) for r in table.latest_per_key(["word"]).collect()] == [("dog", 2)]


def test_a_batch_without_its_marker_is_not_read(spark, folders):
    table = ResultsTable(spark, folders["results"], sj.COUNTS_SCHEMA)
    for batch_id, freq in enumerate((2, 5)):
        table.write(spark.createDataFrame([("dog", freq)], "word string, freq long"), batch_id)
    os.remove(os.path.join(folders["results"], "batch_id=1", "_SUCCESS"))
    assert table.last_committed() == 0
    assert [tuple(r) for r in table.latest_per_key(["word"]).collect()] == [("dog", 2)]


def test_watched_folder_reads_each_file_once(spark, folders):
    os.makedirs(os.path.join(folders["watched"], "archive"))
    results = sj.word_counts_table(spark, folders["results"])
    files = [("one.txt", b"alpha beta\r\nbeta"), ("_tmp.txt", b"hidden"), ("archive/old.txt", b"old"),
             ("two.txt", b"gamma\ralpha\n")]
    for name, data in files:
        with open(os.path.join(folders["watched"], name), "wb") as out:
            out.write(data)
        run(sj.start_word_frequencies(text_stream(spark, folders["watched"]), results, folders["ckpt"],
                                      "text", [], ONCE))
    got = {r.word: r.freq for r in results.latest_per_key(["word"]).collect()}
    assert got == {"alpha": 2, "beta": 2, "gamma": 1}


def test_results_table_is_empty_before_any_batch(spark, folders):
    table = sj.word_counts_table(spark, folders["results"])
    assert table.latest_per_key(["word"]).count() == 0
    assert table.latest_snapshot().where(F.col("word").isNotNull()).count() == 0


def test_a_long_stop_list_is_joined_with_each_batch(spark, folders):
    long_list = (spark.range(100_001).select(F.concat(F.lit("zz"), F.col("id").cast("string")))
                 .union(spark.createDataFrame([("the",), ("a",)], "w string")))
    results = sj.word_counts_table(spark, folders["results"])
    seen = []
    for batch in BATCHES:
        land(spark, folders["landing"], batch)
        seen.extend(line for line, _ in batch)
        stream = table_stream(spark, folders["landing"], SCHEMA)
        run(sj.start_word_frequencies(stream, results, folders["ckpt"], "line", long_list, ONCE))
        got = {r.word: r.freq for r in results.latest_per_key(["word"]).collect()}
        assert got == dict(counts_of(seen, {"the", "a"}))


@pytest.mark.parametrize("start, table", [(sj.start_word_frequencies, sj.word_counts_table),
                                          (sj.start_top_words, sj.top_words_table)])
def test_a_stop_between_the_two_commits_is_made_good(spark, folders, start, table):
    results = table(spark, folders["results"])
    for batch in BATCHES[:2]:
        land(spark, folders["landing"], batch)
        run(start(table_stream(spark, folders["landing"], SCHEMA), results, folders["ckpt"], "line", [], trigger=ONCE))
    # The table has the last batch, Spark's own log and state don't: as if stopped in between.
    for folder, _, names in os.walk(folders["ckpt"]):
        for name in names:
            last = name.strip(".").split(".")[0] == "1" and os.path.basename(folder) == "commits"
            if last or "state" in folder and re.match(r"\.?2[._]", name):
                os.remove(os.path.join(folder, name))
    land(spark, folders["landing"], BATCHES[2])
    run(start(table_stream(spark, folders["landing"], SCHEMA), results, folders["ckpt"], "line", [], trigger=ONCE))
    got = results.latest_snapshot() if table is sj.top_words_table else results.latest_per_key(["word"])
    assert {r.word: r.freq for r in got.collect()} == dict(counts_of([x for b in BATCHES[:3] for x, _ in b]))


def test_a_new_checkpoint_needs_a_new_results_path(spark, folders):
    table = ResultsTable(spark, folders["results"], sj.COUNTS_SCHEMA)
    rows = spark.createDataFrame([("dog", 2)], "word string, freq long")
    table.write(rows, 0)
    table.write(rows, 1)
    with pytest.raises(ValueError, match="new results path"):
        table.write(rows, 0)


def test_old_files_and_only_those_directly_in_the_folder_are_read(spark, folders):
    results = sj.word_counts_table(spark, folders["results"])
    os.makedirs(os.path.join(folders["watched"], "dt=2024-01-01"))
    for name, age in (("new.txt", 0), ("old.txt", 400), ("dt=2024-01-01/deep.txt", 0)):
        path = os.path.join(folders["watched"], name)
        with open(path, "w") as out:
            out.write(name.split("/")[-1].split(".")[0])
        os.utime(path, (1_700_000_000 - age * 86_400,) * 2)
        run(sj.start_word_frequencies(text_stream(spark, folders["watched"]), results, folders["ckpt"], "text", [], ONCE))
    assert {r.word for r in results.latest_per_key(["word"]).collect()} == {"new", "old"}
