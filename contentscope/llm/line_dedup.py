"""Repeated passages across a corpus, found by winnowing over line hashes and deleted after their first use.

A window is the shortest run of lines with at least ``min_words`` words. The
position of its smallest line hash is a fingerprint, so any passage of that many
words, wherever it lies, brings the same fingerprints with it. Fingerprints are
joined on their hash. Around those that occur elsewhere too, the match is
extended to both sides: each window that holds the position is compared, and
overlapping ones make up the full repeated passage. Text without a shared
fingerprint is never compared. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload


def _line_words(line: Column) -> Column:
    """The words of a line, taken as its spaces and one more; 0 for a blank line."""
    trimmed = F.trim(line)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return F.when(F.length(trimmed) == 0, 0).otherwise(spaces + 1)


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines inside passages that occurred before: ``doc_id``, ``digest`` (of the text) and line ``number``.

    Earlier means a smaller ``doc_id``, or the same one and an earlier line.
    Rows are matched to their earliest copy, not to each other, so a passage in a
    third of all documents costs as much as any other.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("number"), F.xxhash64(line).alias("hash"), _line_words(line).cast("long").alias("words")))
    # Within a struct, a null id equals another one.
    texts = (docs.where("text is not null")
             .select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc"), lines.alias("lines"))
             .groupBy("doc").agg(F.first("lines").alias("lines")))
    rows = texts.select("doc", F.explode("lines").alias("line")).select("doc", "line.*").where("words > 0")
    text = Window.partitionBy("doc")
    ordered = text.orderBy("number")
    rows = (rows.withColumn("end_word", F.sum("words").over(ordered))
            .withColumn("start_word", F.col("end_word") - F.col("words")))

    def windows(frame: Window) -> DataFrame:
        return rows.select(
            "doc", F.min("number").over(frame).alias("first"), F.max("number").over(frame).alias("last"),
            F.sum("words").over(frame).alias("words"), F.min(F.struct("hash", "number")).over(frame).alias("least"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"))

    forwards = windows(text.orderBy("start_word").rangeBetween(0, min_words - 1))
    backwards = windows(text.orderBy("end_word").rangeBetween(1 - min_words, 0))
    found = forwards.unionByName(backwards).where(F.col("words") >= min_words)

    fingerprints = found.select("doc", "least").distinct().select("doc", "least.*")
    spark = docs.sparkSession
    fingerprints = store_and_reload(spark, fingerprints, new_work_path(spark, "line-fingerprints"))
    elsewhere = fingerprints.groupBy("hash").count().where("count > 1").select("hash")
    shared = fingerprints.join(elsewhere, "hash").groupBy("doc").agg(F.collect_list("number").alias("shared"))
    around = found.join(shared, "doc").where(F.array_contains("shared", F.col("least.number")))

    place = F.struct("doc", "first")
    origins = (around.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
               .where("origin <> latest").drop("latest"))
    later = around.join(origins, "content").where(place > F.col("origin"))
    return later.select("doc.*", F.explode(F.sequence("first", "last")).alias("number")).distinct()


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with each repeated passage of at least ``min_words`` words left only where it first occurs.

    All rows and columns stay. ``text`` loses the repeated lines, and a new
    column ``n_removed_lines`` counts them (one of that name is replaced). Every
    distinct line of the corpus stays at least once. Shorter repeats stay, as
    do texts without any. A null text stays null; an emptied one is "". Rows
    that repeat both ``doc_id`` and text count as one document and are treated
    alike. A null ``doc_id`` comes before all others.
    """
    docs = docs.drop("n_removed_lines")
    removed = (repeated_lines(docs, min_words).groupBy("doc_id", "digest")
               .agg(F.collect_list("number").alias("__removed"))
               .select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"), "__removed"))
    joined = docs.join(removed, docs["doc_id"].eqNullSafe(removed["__id"])
                       & (F.xxhash64(docs["text"]) == removed["__digest"]), "left")
    lines = F.split("text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__removed"))
    left = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*[left.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         F.coalesce(F.size("__removed"), F.lit(0)).alias("n_removed_lines"))
