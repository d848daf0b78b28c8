"""Words, tables and stored intermediates shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.session import fresh_dir

#: Words are runs of anything but the six ASCII white-space characters, which
#: is also how ``bytes.split()`` cuts; both forms give the same words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text``; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words with A-Z lower-cased and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda may be inlined by the optimizer and then
    computed again for every array element; a lambda variable never is.
    """
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back.

    Cuts the lineage: what follows survives a lost executor without redoing
    what came before, and two readers see the same rows.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
