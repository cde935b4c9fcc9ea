"""CSV exports of any size, with quoted line breaks, read in many tasks.

A task that starts in the middle of a file can't see whether it starts inside a quoted field, so
plain readers give such a file to one task. Here every block of a file counts its quotes first. The
quotes in the blocks before tell whether a block starts inside a field, and each line then knows
whether it starts a record. Records of one line are parsed where they are; only the lines of longer
ones are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}
BLOCK = ["file", "block"]


def with_places(lines: DataFrame) -> DataFrame:
    """Add each line's ``place`` in its block (from 1), ``odd`` (1 after an odd number of quotes in the block) and ``outside``.

    ``outside`` counts the lines up to this one that are not odd. A task reads the lines of a block in
    order, so running sums in the task do, and no line is moved.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place, quotes, outside = None, 0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            file, block = batch["file"], batch["block"].to_numpy()
            rows = np.arange(batch.num_rows)
            new = np.empty(batch.num_rows, dtype=bool)
            new[0] = (file[0].as_py(), block[0]) != last
            new[1:] = (block[1:] != block[:-1]) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
            # The row where each row's block starts; -1 if that was in an earlier batch.
            start = np.maximum.accumulate(np.where(new, rows, -1))

            def running(amounts: np.ndarray, before: int) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(amounts)])
                return sums[1:] + np.where(start < 0, before, -sums[start])

            places = running(np.ones_like(rows), place)
            counted = batch["quotes"].to_numpy()
            all_quotes = running(counted, quotes)
            odd = (all_quotes - counted) % 2
            all_outside = running(1 - odd, outside)
            last, place, quotes, outside = (file[-1].as_py(), block[-1]), places[-1], all_quotes[-1], all_outside[-1]
            added = [pa.array(a, pa.int64()) for a in (places, odd, all_outside)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "place", "odd", "outside"])

    types = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    return lines.mapInArrow(add, f"{types}, place long, odd long, outside long")


def _records_begun(lines: str, outside: str) -> Column:
    """Records that start among the first ``lines`` of a block, ``outside`` of them after an even number of its quotes."""
    return F.when(F.col("inside") == 0, F.col(outside)).otherwise(F.col(lines) - F.col(outside))


def records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The records of the CSV files at ``path`` (a file, or a folder of files) as a column ``record``, and the column names.

    Every file starts with the same header of one line. A quote that is never closed is an error, since
    all that follows would be one field.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.regexp_count("value", F.lit('"')).cast("long").alias("quotes"),
    )
    start = lines.where("block = 0").select("value").first()
    if start is None:
        raise ValueError(f"{path} has no header")
    header = start["value"].lstrip("﻿").rstrip("\r")
    one = spark.range(1).select(F.lit(header).alias("h"))
    names = one.select(F.from_csv("h", ", ".join(f"_{i} string" for i in range(header.count(",") + 1)), CSV_OPTIONS).alias("n")).first()["n"]

    # One row for each block: does it start inside a field, and which record before it is still open there?
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = with_places(lines.select(*BLOCK, "quotes")).groupBy(*BLOCK)
    blocks = blocks.agg((F.sum("quotes") % 2).alias("flips"), F.max("place").alias("lines"), F.max("outside").alias("outside"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("flips").over(in_file), F.lit(0)) % 2)
    last_record = F.struct("block", _records_begun("lines", "outside").alias("number"))
    blocks = blocks.withColumn("open", F.last(F.when(last_record["number"] > 0, last_record), ignorenulls=True).over(in_file))
    unclosed = blocks.groupBy("file").agg((F.sum("flips") % 2).alias("open")).where("open = 1").first()
    if unclosed:
        raise ValueError(f"{unclosed['file']} has a quote that is never closed")

    # There are few blocks, so the lines stay where they were read.
    placed = with_places(lines).join(F.broadcast(blocks.select(*BLOCK, "inside", "open")), BLOCK)
    placed = placed.where(~((F.col("block") == 0) & (F.col("place") == 1)))
    whole = (F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)
    # A record is named by the block that it starts in and its number there.
    number = _records_begun("place", "outside")
    home = F.when(number > 0, F.struct("block", number.alias("number"))).otherwise(F.col("open"))
    parts = placed.where(~whole).groupBy("file", home.alias("home")).agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("lines"))
    joined = parts.select(F.array_join(F.col("lines.value"), "\n").alias("record"))
    found = placed.where(whole & (F.trim("value") != "")).select(F.col("value").alias("record")).unionByName(joined)
    if start["value"].endswith("\r"):
        found = found.select(F.regexp_replace("record", "\r$", "").alias("record"))
    return found, list(names)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files at ``path`` as text, exactly as written; an empty field is null."""
    found, names = records(spark, path)
    fields = F.from_csv("record", ", ".join(f"_{i} string" for i in range(len(names))), CSV_OPTIONS)
    return found.select(fields.alias("r")).select(*[F.col(f"r._{i}").alias(name) for i, name in enumerate(names)])
