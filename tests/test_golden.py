"""Hand-worked cases of the three jobs and their parts."""

import gzip
import os
import subprocess
import sys

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from textstats import read_lines, read_stopwords, write_pairs
from textstats.functions.stopwords import DEFAULT_STOP_WORDS, SMALL_STOP_LIST
from textstats.operators.text import tokenize
from textstats.plans import files, jobs
from textstats.sources.text_files import directly_in

STOP = list(SMALL_STOP_LIST)

POEM = [
    "The quick brown fox; the QUICK dog.",
    "A dog and a fox: 42 foxes!",
    "",
    "It's the dog's dinner",
]


def frame(spark, texts, col="text"):
    return spark.createDataFrame([(t,) for t in texts], f"{col} string")


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_word_frequencies_of_a_small_text(spark):
    got = pairs(jobs.sorted_word_frequencies(frame(spark, POEM), stopwords=STOP))
    assert got == [("42", 1), ("brown", 1), ("dinner", 1), ("dog", 3), ("fox", 2), ("foxes", 1), ("quick", 2)]


def test_top_words_of_a_small_text(spark):
    got = pairs(jobs.top_words(frame(spark, POEM), stopwords=STOP).orderBy("position"))
    assert got == [(1, "dog", 3), (2, "fox", 2), (3, "quick", 2), (4, "42", 1), (5, "brown", 1),
                   (6, "dinner", 1), (7, "foxes", 1)]


def test_length_by_initial_of_a_small_text(spark):
    got = pairs(jobs.sorted_length_by_initial(frame(spark, POEM), stopwords=STOP))
    assert got == [("4", 2.0), ("b", 5.0), ("d", 3.75), ("f", 3.67), ("q", 5.0)]


@pytest.mark.parametrize("text, expected", [
    ("don't", ["don", "t"]),
    ("e-mail_me@Site.org", ["e", "mail", "me", "site", "org"]),
    ("3.14 1,000 007", ["3", "14", "1", "000", "007"]),
    ("café niño Straße", ["caf", "ni", "o", "stra", "e"]),
    ("tab\tstop\nline", ["tab", "stop", "line"]),
    ("<div>Hi&amp;bye</div>", ["div", "hi", "amp", "bye", "div"]),
    ("xİy", ["xi", "y"]),
    ("xKy", ["xky"]),
    ("你好", []),
    ("", []),
    ("  ?! ", []),
    (None, []),
])
def test_token_boundaries(spark, text, expected):
    got = [r.word for r in tokenize(frame(spark, [text])).collect()]
    assert got == expected


def test_top_k_cuts_at_k(spark):
    texts = [" ".join([f"w{i:03d}"] * i) for i in range(1, 251)]
    got = pairs(jobs.top_words(frame(spark, texts), stopwords=[]).orderBy("position"))
    assert len(got) == 200
    assert got[0] == (1, "w250", 250) and got[-1] == (200, "w051", 51)


def test_top_k_ties_go_in_word_order(spark):
    texts = [f"w{i:03d}" for i in range(1, 251)]
    got = pairs(jobs.top_words(frame(spark, texts), stopwords=[]).orderBy("position"))
    assert [w for _, w, _ in got] == [f"w{i:03d}" for i in range(1, 201)]


@pytest.mark.parametrize("tokens, expected", [
    (["bbbb"] * 7 + ["bbbbb"], 4.12),
    (["cccc"] * 5 + ["ccccc"] * 3, 4.38),
    (["dd"] * 13 + ["ddd"] * 27, 2.67),
    (["ff"] * 31 + ["fff"] * 9, 2.23),
])
def test_means_round_half_even_on_the_binary_value(spark, tokens, expected):
    got = pairs(jobs.length_by_initial(frame(spark, [" ".join(tokens)]), stopwords=[]))
    assert got == [(tokens[0][0], expected)]


def kept(spark, stopwords):
    return jobs.word_frequencies(frame(spark, POEM), stopwords=stopwords).agg({"freq": "sum"}).first()[0] or 0


def test_stop_list_file_is_used_verbatim(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    with open(path, "wb") as out:
        out.write(b"the\r\nthe\nFox\ndog \n\nquick")
    entries = read_stopwords(spark, path)
    assert sorted(r.word for r in entries.collect()) == ["", "Fox", "dog ", "quick", "the"]
    assert kept(spark, entries) == 15


def test_empty_stop_list_removes_nothing(spark):
    assert kept(spark, []) == 20


def test_null_stop_entry_is_ignored(spark):
    assert kept(spark, ["the", None]) == 17


def test_default_stop_list_is_used_without_one(spark):
    assert "the" in DEFAULT_STOP_WORDS and "s" in DEFAULT_STOP_WORDS
    assert kept(spark, None) == 11


def test_input_folder_follows_the_text_scan_rules(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "wb") as out:
        out.write(b"\xef\xbb\xbfbom\r\ncr\rlf\n\nab\xffcd\nlast")
    with open(os.path.join(scratch, "z.txt.gz"), "wb") as out:
        out.write(gzip.compress(b"zipped\n"))
    for hidden in ("_h", ".d"):
        with open(os.path.join(scratch, hidden), "w") as out:
            out.write("hidden words")
    os.makedirs(os.path.join(scratch, "sub"))
    with open(os.path.join(scratch, "sub", "n.txt"), "w") as out:
        out.write("nested")
    lines = read_lines(spark, scratch)
    assert lines.count() == 7
    words = sorted(r.word for r in jobs.word_frequencies(lines, stopwords=[]).collect())
    assert words == sorted(["bom", "cr", "lf", "ab", "cd", "last", "zipped"])


def test_missing_input_path_fails(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, os.path.join(scratch, "missing")).count()


def test_output_folder_format_and_refusal(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = spark.createDataFrame([("a", 5.0), ("b", 4.5), ("7", 4.33)], "first_char string, avg_len double")
    write_pairs(rows.repartition(5), out, ["first_char"], single_file=True)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        assert f.read() == "7\t4.33\na\t5.0\nb\t4.5\n"
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_pairs(rows, out)


def test_only_stop_words_gives_empty_results(spark):
    df = frame(spark, ["the and a"])
    wf = jobs.word_frequencies(df, stopwords=STOP)
    tw = jobs.top_words(df, stopwords=STOP)
    lb = jobs.length_by_initial(df, stopwords=STOP)
    assert wf.count() == 0 and tw.count() == 0 and lb.count() == 0
    assert wf.columns == ["word", "freq"]
    assert tw.columns == ["position", "word", "freq"]
    assert lb.columns == ["first_char", "avg_len"]


def test_ranking_numbers_rows_across_many_partitions(spark):
    from textstats.operators.ranking import rank_vocabulary

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        texts = [" ".join(f"w{i % 53}" for i in range(n, n + (n % 17) + 1)) for n in range(300)]
        counts = jobs.word_frequencies(frame(spark, texts).repartition(5), stopwords=[])
        got = [tuple(r) for r in rank_vocabulary(counts).orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    expected = sorted(((r.word, r.freq) for r in counts.collect()), key=lambda wf: (-wf[1], wf[0]))
    assert got == [(i + 1, w, f) for i, (w, f) in enumerate(expected)]


def test_ranked_frequencies_keep_the_whole_vocabulary(spark):
    got = pairs(jobs.ranked_word_frequencies(frame(spark, POEM), stopwords=STOP))
    assert got == [("dog", 3), ("fox", 2), ("quick", 2), ("42", 1), ("brown", 1), ("dinner", 1), ("foxes", 1)]


# Rows of (file, offset, line); copies of a key are identical, as a loader
# that wrote some lines twice would leave them. Null keys count as equal.
REPEATED_LINES = [
    ("a.txt", 0, "dog dog fox"),
    ("a.txt", 0, "dog dog fox"),
    ("a.txt", 0, "dog dog fox"),
    ("a.txt", 12, "dog dog fox"),
    ("b.txt", 0, "the cat"),
    (None, 5, "owl owl"),
    (None, 5, "owl owl"),
    (None, None, "bat"),
    (None, None, "bat"),
    ("c.txt", 1, None),
    ("c.txt", 1, None),
]


def test_each_key_counts_once(spark):
    df = spark.createDataFrame(REPEATED_LINES, "file string, offset long, text string")
    got = pairs(jobs.word_frequencies_once_per_key(df, ["file", "offset"], "text", STOP).orderBy("word"))
    assert got == [("bat", 1), ("cat", 1), ("dog", 4), ("fox", 2), ("owl", 2)]
    assert got == pairs(jobs.sorted_word_frequencies(df.dropDuplicates(["file", "offset"]), "text", STOP))


def test_file_job_takes_a_very_long_stop_list(spark, scratch):
    with open(os.path.join(scratch, "in.txt"), "w") as out:
        out.write("\n".join(POEM))
    stop_path = os.path.join(scratch, "stop.txt")
    with open(stop_path, "w") as out:
        out.write("\n".join([*STOP, *(f"zz{i}" for i in range(100_001))]))
    got = pairs(files.run_word_frequencies(spark, os.path.join(scratch, "in.txt"), os.path.join(scratch, "out"),
                                           stop_path))
    assert got == pairs(jobs.sorted_word_frequencies(frame(spark, POEM), stopwords=STOP))


def test_command_line_writes_once_and_refuses_an_existing_output(scratch):
    with open(os.path.join(scratch, "in.txt"), "w") as out:
        out.write("\n".join(POEM))
    with open(os.path.join(scratch, "stop.txt"), "w") as out:
        out.write("\n".join(STOP))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    command = [sys.executable, "-m", "textstats", "word-frequencies", os.path.join(scratch, "in.txt"),
               os.path.join(scratch, "out"), "--stop-list", os.path.join(scratch, "stop.txt"), "--single-file"]
    first = subprocess.run(command, env=env, capture_output=True, text=True, timeout=300)
    assert first.returncode == 0, first.stderr
    (part,) = [f for f in os.listdir(os.path.join(scratch, "out")) if f.startswith("part-")]
    with open(os.path.join(scratch, "out", part)) as f:
        assert f.read() == "42\t1\nbrown\t1\ndinner\t1\ndog\t3\nfox\t2\nfoxes\t1\nquick\t2\n"
    second = subprocess.run(command, env=env, capture_output=True, text=True, timeout=300)
    assert second.returncode == 1 and "PATH_ALREADY_EXISTS" in second.stderr


def test_a_python_stop_list_may_be_of_any_length(spark):
    stop = [*STOP, *(f"zz{i}" for i in range(100_001))]
    got = pairs(jobs.sorted_word_frequencies(frame(spark, POEM), stopwords=stop))
    assert got == pairs(jobs.sorted_word_frequencies(frame(spark, POEM), stopwords=STOP))


def test_only_files_directly_in_the_folder_are_read(spark, scratch):
    for name in ("a.txt", "dt=2024-01-01/b.txt", "archive/c.txt"):
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as out:
            out.write(f"line of {name}")
    assert [r.text for r in files.read_lines(spark, scratch).collect()] == ["line of a.txt"]


def test_a_missing_stop_list_fails_before_any_output(spark, scratch):
    with open(os.path.join(scratch, "in.txt"), "w") as out:
        out.write("a dog")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        files.run_word_frequencies(spark, os.path.join(scratch, "in.txt"), os.path.join(scratch, "out"),
                                   os.path.join(scratch, "missing.txt"))
    assert not os.path.exists(os.path.join(scratch, "out"))


TURKISH = """
from textstats import word_frequencies
from textstats.operators.text import normalize_text
from textstats.session import build_session
spark = build_session(master="local[1]", **{"spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR"})
assert spark.sparkContext._jvm.java.util.Locale.getDefault().getLanguage() == "tr"
lines = spark.createDataFrame([("TITLE \u212aelvin \u0130x \u00cc",)], "text string")
print("GOT", sorted(r.word for r in word_frequencies(lines, stopwords=[]).collect()), normalize_text(lines).first().text)
"""


def test_words_do_not_depend_on_the_locale():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", TURKISH], env=env, capture_output=True, text=True, timeout=300)
    assert "GOT ['i', 'kelvin', 'title', 'x'] title kelvin i x  " in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("folder, inside, deeper", [
    ("s3a://bucket/", "s3a://bucket/a.txt", "s3a://bucket/x/a.txt"),
    ("s3a://bucket", "s3a://bucket/a.txt", "s3a://bucket/x/a.txt"),
    ("file:/", "file:///a.txt", "file:///x/a.txt"),
    ("hdfs://host:8020/in/put", "hdfs://host:8020/in/put/a%20b.txt", "hdfs://host:8020/in/put/k=v/a.txt"),
])
def test_only_files_directly_in_a_folder_are_read(spark, folder, inside, deeper):
    paths = spark.createDataFrame([(inside,), (deeper,)], "path string")
    assert [r.path for r in paths.where(directly_in(F.col("path"), folder)).collect()] == [inside]
