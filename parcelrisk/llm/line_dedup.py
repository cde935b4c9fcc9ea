"""Line deduplication: delete runs of lines that stand earlier in the corpus.

Lines are hashed, and each stretch of at least ``min_chars`` characters of whole lines elects its
smallest line hash as a fingerprint, so two texts that share such a stretch share a fingerprint.
Only stretches around fingerprints that occur at several places go on; there the match extends
from the fingerprint to both ends of the stretch. Stretches are taken from each line onwards and
back from each line, so those of a repeated run reach its first and its last line, and overlapping
matches join into the whole run.
The first place of a stretch is found by aggregation, so a line that a third of all documents
hold never meets its copies in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelrisk.llm.frames import written

# Shorter runs are everyday wording: greetings, headings, one-line notices.
MIN_CHARS = 100
DOC = ["doc_id", "text_code"]


def stretches(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The shortest stretches of ``min_chars`` characters or more that begin or end at a line that is not blank.

    Columns: ``doc_id``, ``text_code``, ``first`` and ``last`` line (from 0), ``mark`` (the elected
    fingerprint), ``mark_line``, and ``code`` and ``chars`` that stand for the whole wording.
    """
    line = F.rtrim("line")
    lines = (
        documents.select("doc_id", F.xxhash64("text").alias("text_code"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select(*DOC, "pos", F.xxhash64(line).alias("hash"), F.length(line).cast("long").alias("chars"))
        .where("chars > 0")
        .distinct()
    )
    text = Window.partitionBy(*DOC)
    onwards = text.orderBy("start").rangeBetween(0, min_chars - 1)
    back = text.orderBy("end").rangeBetween(1 - min_chars, 0)

    def stretch(lines: WindowSpec) -> Column:
        return F.struct(
            F.min("pos").over(lines).alias("first"),
            F.max("pos").over(lines).alias("last"),
            F.min(F.struct("hash", "pos")).over(lines).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(lines)).alias("code"),
            F.sum("chars").over(lines).alias("chars"),
        )

    # A stretch that is too short without its last line is also the one from its first line onwards.
    found = F.array(
        F.when(F.col("onwards.chars") >= min_chars, F.col("onwards")),
        F.when(F.col("back.chars") - F.col("chars") >= min_chars, F.col("back")),
    )
    return (
        lines.withColumn("end", F.sum("chars").over(text.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("chars"))
        .select(*DOC, "chars", stretch(onwards).alias("onwards"), stretch(back).alias("back"))
        .select(*DOC, F.explode(found).alias("found"))
        .where("found is not null")
        .select(*DOC, "found.first", "found.last", F.col("found.mark.hash").alias("mark"), F.col("found.mark.pos").alias("mark_line"), "found.code", "found.chars")
    )


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``text_code`` and the sorted array ``lines`` of each document that has lines to delete.

    A line goes if it lies in a stretch that also stands at an earlier place: in a document with a
    smaller id (null comes first), or further up in the same one.
    """
    found = written(stretches(documents, min_chars), "line-stretches")
    places = found.select("mark", *DOC, "mark_line").distinct()
    shared = places.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    place = F.struct("doc_id", "text_code", "first")
    candidates = found.join(shared, "mark", "left_semi")
    # Written before the join, so that Spark can split a stretch that very many documents hold.
    earliest = candidates.groupBy("code", "chars").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    earliest = written(earliest, "earliest-stretches")
    later = candidates.join(earliest, ["code", "chars"]).where(place > F.col("origin"))
    return (
        later.select(*DOC, F.explode(F.sequence("first", "last")).alias("pos"))
        .groupBy(*DOC)
        .agg(F.sort_array(F.collect_set("pos")).alias("lines"))
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` with later repeated runs deleted from ``text``, and ``removed_lines``, their number.

    All rows stay, those left with an empty text too. A null or empty text has nothing to delete.
    Rows that repeat both id and text count as one document and get the same result. A column
    that is called ``removed_lines`` already is replaced.
    """
    gone = repeated_lines(documents, min_chars)
    # As one struct, so that no column of the documents clashes with those of the join.
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    joined = whole.join(gone, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_code")), "left")
    split = F.split("doc.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("lines"))
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("removed_lines"))
