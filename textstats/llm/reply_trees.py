"""Chat formatting of reply trees, in built-in functions only.

A message answers another one, so the messages of a thread form a tree and every
path from its first message to a leaf is a conversation. Repeated self-joins, each
reaching twice as far up as the one before, list the messages of every path.
Branches are ranked by score, and each chosen one becomes one formatted text.

Template. A turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts
every ``<|`` gets a backslash in the middle, and one that already has backslashes
there gets one more, so no text can pass for a mark and all can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"<\\(\\*)\|", "<$1|")


def from_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """Messages of plain conversations, each turn answering the one before.

    Turns that share a number, repeated rows included, follow each other by role and text.
    """
    place = F.row_number().over(Window.partitionBy(conversation).orderBy(turn, role, text)).cast("long")
    placed = turns.select(F.col(conversation).alias("tree_id"), place.alias("message_id"), role, text)
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return placed.select("tree_id", "message_id", parent.alias("parent_id"), F.col(role).alias("role"),
                         F.col(text).alias("text"), F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``message_id`` and ``above`` (steps above the leaf) of every path.

    A message whose parent isn't in its tree is a first message. Messages that
    answer each other in a circle have no first message, so no path holds them.
    """
    nodes = materialize(messages.select("tree_id", "message_id", "parent_id").distinct())
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id")).distinct()
    up = materialize(nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", "parent_id"))
    answered = up.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = nodes.join(answered, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id").distinct()
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while not up.isEmpty():
        if reach > largest:
            circling = up.select("tree_id", F.col("message_id").alias("leaf_id")).distinct()
            return paths.join(circling, ["tree_id", "leaf_id"], "left_anti")
        higher = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("parent_id").alias("message_id"), (F.col("above") + reach).alias("above"))
        paths = materialize(paths.union(higher))
        further = up.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("_higher"))
        up = materialize(up.join(further, ["tree_id", "parent_id"]).select(
            "tree_id", "message_id", F.col("_higher").alias("parent_id")))
        reach *= 2
    return paths


def format_trees(messages: DataFrame, most: int = 1) -> DataFrame:
    """The ``most`` best branches of every tree, each formatted as one conversation.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``; a branch's score is the mean of its messages' (null counts as 0), and the
    smaller leaf id wins a tie. Returns ``tree_id``, ``leaf_id``, ``branch`` (1 is the best),
    ``score``, ``formatted`` and ``loss_spans``: ``start`` (from 1, in code points) and
    ``length`` of each assistant text in ``formatted``, the text that training learns.

    Null roles and texts count as empty. A message id given twice in a tree puts both
    rows into the path. Trees with a null id and messages with one are left out, since
    nothing can answer them. Other columns are ignored.
    """
    known = messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull()).select(
        "tree_id", "message_id", "parent_id", "role", "text", "score")
    paths = branches(known)
    scores = paths.join(known.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy(
        "tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    chosen = scores.withColumn("branch", rank).where(F.col("branch") <= most)

    said = known.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
                        escape(F.col("text")).alias("body"))
    turns = paths.join(chosen, ["tree_id", "leaf_id"]).join(said, ["tree_id", "message_id"])
    order = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above"), "head", "body")
    turn = F.concat("head", "body", F.lit(END))
    before = F.sum(F.char_length(turn)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = turns.select(
        "tree_id", "leaf_id", "branch", "score", F.row_number().over(order).alias("place"), turn.alias("turn"),
        F.when(F.col("role") == TRAINED_ROLE, F.struct(
            (before - F.char_length("body") - len(END) + 1).cast("int").alias("start"),
            F.char_length("body").alias("length"))).alias("span"))
    whole = placed.groupBy("tree_id", "leaf_id", "branch", "score").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "span"))).alias("turns"))
    return whole.select("tree_id", "leaf_id", "branch", "score", F.concat_ws("", "turns.turn").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, one piece after another."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))))
