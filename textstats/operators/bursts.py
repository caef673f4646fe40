"""Days on which a word suddenly surges.

Every day of a word is either normal, with the word's usual share of all words, or a surge
with twice that share. A day costs the negative log-likelihood of the word's count, and each
start of a surge costs the logarithm of the number of days. The cheapest labelling tells
which runs of days are surges.

The labelling is found by one fold over the days on which a word occurs. Days without it
can only lie inside a surge, where their price depends on the number of other words alone;
running totals of all words give it for a whole gap at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.session import materialize

RUN = "struct<first_day:date,last_day:date,freq:bigint,weight:double>"


def _surges(days: Column, penalty: Column, price: Column) -> Column:
    """The runs of surge days of one word.

    ``days`` holds its days in order: ``day``, ``freq``, ``total`` (all words of the day) and
    ``before`` (all words of earlier days). ``price`` is what one other word costs in a surge.
    """
    def labelling(value: Column, runs: Column) -> Column:
        return F.struct(value.alias("value"), runs.alias("runs"))

    none = F.expr(f"cast(array() as array<{RUN}>)")
    start = F.struct(labelling(F.lit(0.0), none).alias("normal"), labelling(F.lit(float("-inf")), none).alias("surge"),
                     F.lit(0).cast("long").alias("after"))

    def better(one: Column, two: Column) -> Column:
        return F.when(one["value"] >= two["value"], one).otherwise(two)

    def add_day(state: Column, day: Column) -> Column:
        gain = day["freq"] * F.ln(F.lit(2.0)) - (day["total"] - day["freq"]) * price
        gap = (day["before"] - state["after"]) * price
        # A surge ends for free, so the best labelling up to now goes on as normal.
        normal = better(state["normal"], state["surge"])
        run = F.struct(day["day"].alias("first_day"), day["day"].alias("last_day"), day["freq"].alias("freq"),
                       gain.alias("weight"))
        begun = labelling(normal["value"] + gain - penalty, F.concat(normal["runs"], F.array(run)))
        runs = state["surge"]["runs"]
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["first_day"].alias("first_day"), day["day"].alias("last_day"),
                          (last["freq"] + day["freq"]).alias("freq"), (last["weight"] + gain - gap).alias("weight"))
        going_on = labelling(state["surge"]["value"] + gain - gap,
                             F.concat(F.slice(runs, F.lit(1), F.greatest(F.size(runs) - 1, F.lit(0))), F.array(longer)))
        return F.struct(normal.alias("normal"), better(begun, going_on).alias("surge"),
                        (day["before"] + day["total"]).alias("after"))

    return F.aggregate(days, start, add_day, lambda state: better(state["normal"], state["surge"])["runs"])


def word_surges(daily: DataFrame) -> DataFrame:
    """``word``, ``first_day``, ``last_day``, ``freq`` and ``weight`` for each surge of a word.

    ``daily`` has one row per ``day`` and ``word`` with its ``freq``; rows without a day are
    ignored. ``weight`` is how much less likely the run's counts are at the usual share.
    Words that make up half of the text or more never surge.
    """
    daily = materialize(daily.where(F.col("day").isNotNull()).select("day", "word", "freq"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar day
    days = daily.groupBy("day").agg(F.sum("freq").alias("total")).select(
        "day", "total", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    every = days.agg(F.count("*").alias("n_days"), F.sum("total").alias("all_words"))
    # Even with all its occurrences in one day, a word must be frequent enough to pay for the start of a surge.
    sums = daily.groupBy("word").agg(F.sum("freq").alias("uses")).crossJoin(F.broadcast(every)).where(
        (F.col("uses") * F.ln(F.lit(2.0)) >= F.ln("n_days")) & (2 * F.col("uses") < F.col("all_words")))
    day = F.struct("day", "freq", "total", "before")
    by_word = daily.join(days, "day").groupBy("word").agg(F.sort_array(F.collect_list(day)).alias("days")).join(sums, "word")
    share = F.col("uses") / F.col("all_words")
    runs = _surges(F.col("days"), F.ln("n_days"), F.ln((1 - share) / (1 - 2 * share)))
    return by_word.select("word", F.inline(runs))
