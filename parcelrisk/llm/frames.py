"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from uuid import uuid4
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrisk.session import work_dir

# Every run of characters that is no word character: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    Where all characters are ASCII, Spark's much quicker ``lower`` does the same.
    """
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(letters)


def words(lowered: Column) -> Column:
    """The words of a text that is in lower case already; none for a null text."""
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read from there.

    The written table cuts the lineage: a lost executor costs a new read, not a new computation.
    Shuffle files go as soon as the table is written, so a chain of steps needs the disk of one.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/parcelrisk/{name}-{uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def delete(*tables: DataFrame) -> None:
    """Delete the files of tables that ``written`` made, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def bitmap(numbers: DataFrame, size: int) -> np.ndarray:
    """One bit for each number from 0 to ``size`` - 1, set for those in the only column of ``numbers``.

    Spark packs the bits, so the driver gets ``size`` of them at most, however many rows there are.
    """
    place = F.col(numbers.columns[0]) + 1
    # The numbers travel, and not a bitmap of each part from every task.
    placed = numbers.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("at")).repartition("part")
    parts = placed.groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits"))
    found = np.zeros(-(-size // 8), dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        start = (part - 1) * len(bits)
        found[start : start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)[: len(found) - start]
    return found


def has_bit(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bit of each number in ``at`` is set."""
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
