"""Tab-separated key/value output.

Results are written as ``key<TAB>value`` lines with no header, the format of a
classic line-oriented word-count job. A double prints as Spark casts it to a
string, so 5.0 stays ``5.0``. The writer refuses a folder that already exists
(``PATH_ALREADY_EXISTS``) before doing any work, and the output committer
writes a ``_SUCCESS`` marker only once every part file is in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_pairs(df: DataFrame, path: str, order: Sequence[str | Column] = (), single_file: bool = False) -> None:
    """Write the first two columns of ``df`` as ``key<TAB>value`` lines, sorted by ``order``.

    The part files are sorted in file-name order, each within itself. With ``single_file``
    one task merges all rows and only then sorts them, so the order doesn't depend on where
    rows came from. That is meant for results of modest size.
    """
    key, value = df.columns[:2]
    if single_file:
        df = df.repartition(1)
    if order:
        df = df.sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    lines = df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_pairs(spark: SparkSession, path: str, key: str = "word", value: str = "freq",
               value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back into a typed two-column frame."""
    schema = f"`{key}` string, `{value}` {value_type}"
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)
