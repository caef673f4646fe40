"""Helpers shared by the operators: columns made in Arrow batches, and labelled samples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textstats.session import materialize

# Rows that a maker of columns gets at once.
ROWS_AT_ONCE = 256


def add_columns(docs: DataFrame, given: list[Column], made: str, maker: Callable,
                rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``docs`` with the columns ``made`` (as in a schema), computed from the expressions ``given``.

    ``maker()`` is called once per task and returns a function from the given
    arrays to one array for each made column. All other columns stay, whatever
    their names; columns that are made anew are replaced.
    """
    schema = StructType.fromDDL(made)
    kept = [c for c in docs.columns if c not in schema.names]
    source = docs.select(*[c.alias(f"given_{i}") for i, c in enumerate(given)],
                         *[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(kept)])
    inputs = len(given)
    out = StructType(source.schema.fields[inputs:] + schema.fields)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = maker()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                arrays = [*part.columns[inputs:], *make(*part.columns[:inputs])]
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return source.mapInArrow(rows, out).toDF(*kept, *schema.names)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``per_class`` documents labelled 0 and as many labelled 1.

    They are chosen by a hash of their id. Other labels, null ids and null texts are ignored.
    The sample is saved once, in the shared checkpoint folder; its texts stay in Spark.
    """
    known = _known(labels, label_col, id_col)
    zeros, ones = (known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
                   for label in (0, 1))
    # At most twice ``per_class`` short rows, so the documents need no shuffle.
    texts = docs.where(F.col(text_col).isNotNull()).join(F.broadcast(zeros.union(ones)), F.col(id_col) == F.col("_id"))
    return materialize(texts.select(F.col("_id").alias("id"), F.col(text_col).cast("string").alias("text"),
                                    F.col("_label").alias("label")))


def class_weights(taken: list[int], docs: DataFrame, labels: DataFrame, label_col: str,
                  id_col: str = "doc_id", text_col: str = "text") -> tuple[float, float]:
    """How many labelled documents one of a ``labelled_sample`` stands for, if labelled 0 and if labelled 1.

    ``taken`` lists the labels of the sample.
    With these weights both classes keep their true shares, however many documents there are.
    """
    usable = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_doc"))
    found = usable.join(_known(labels, label_col, id_col), F.col("_doc") == F.col("_id"))
    counts, taken = dict(found.groupBy("_label").count().collect()), Counter(taken)
    zero, one = (counts[label] / taken[label] if taken[label] else 1.0 for label in (0, 1))
    return zero, one


def _known(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    return labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).distinct()
