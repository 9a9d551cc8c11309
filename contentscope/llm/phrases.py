"""Phrase collocations from a weighted de Bruijn graph of word sequences.

The edges of the graph are sequences of ``longest`` words, and its nodes the
overlaps between them. Only edges are counted in the text. The count of a
shorter phrase is the flow through its node: all edges that begin with it, plus
the places where it ends a piece of text and no edge follows. Graphs of parts
of the corpus are merged by adding their weights.

A phrase can't be frequent if it holds a rare word pair. Pairs are therefore
counted first, by hash. A Bloom filter of the frequent ones cuts the text
where a rare pair stands, which leaves short pieces with few distinct edges. The
filter's size is bounded, and its errors only leave some text uncut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contentscope.llm.bloom import ShardedFilter, build_filter, mixed
from contentscope.llm.texts import RollingHash, text_slices
from contentscope.session import new_work_path

#: Characters that end a piece of text, and those between words.
PIECE_ENDS = b".,;:!?\n\v\f\r"
GAPS = b" \t"

#: Bytes of text whose graph is built at once.
SLICE = 1 << 21
#: Largest size of the filter of frequent pairs.
FILTER_BYTES = 1 << 24

_CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)  # 0: in a word, 1: between words, 2: ends a piece
_KIND[list(GAPS)] = 1
_KIND[list(PIECE_ENDS)] = 2


@dataclass(frozen=True)
class Words:
    """The words of some texts in order: numbers into ``known``, their language, and whether the next one follows in the same piece."""

    known: pa.Array
    ids: np.ndarray
    language: np.ndarray
    followed: np.ndarray

    def pair_hashes(self, languages: list[str]) -> np.ndarray:
        """A hash for each word with the one after it, which must exist."""
        _, offsets, letters = self.known.buffers()
        offsets = np.frombuffer(offsets, np.int32)[:len(self.known) + 1]
        words = RollingHash(_CODES[np.frombuffer(letters, np.uint8)[:offsets[-1]]]).of(offsets[:-1], offsets[1:])
        seeds = np.array([xxh64_intdigest(name, 1) for name in languages], np.uint64)
        first, second = mixed(words)[self.ids], words[self.ids]
        return mixed(first[:-1] + second[1:] + seeds[self.language[:-1]])


def find_words(data: np.ndarray, bounds: np.ndarray, languages: np.ndarray) -> Words:
    """Words of texts that lie back to back in ``data``; ``languages`` has a number for each text."""
    kind = _KIND[data]
    in_word = kind == 0
    begins, ends = in_word.copy(), in_word.copy()
    begins[1:] &= ~in_word[:-1]
    ends[:-1] &= ~in_word[1:]
    filled = bounds[:-1] < bounds[1:]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[first], ends[last] = in_word[first], in_word[last]  # texts touch each other
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    pieces = np.cumsum(kind == 2, dtype=np.int32)[start]
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
    letters = np.ascontiguousarray(_LOWER[data[in_word]])
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    followed = np.zeros(len(start), bool)
    followed[:-1] = (pieces[1:] == pieces[:-1]) & (text[1:] == text[:-1])
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), languages[text], followed)


def phrase_flows(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray, list[pa.Array], np.ndarray]]:
    """For each length from ``longest`` down to 0: the languages, words and counts of all phrases.

    One edge begins at each word; near the end of a piece it is shorter. The
    phrase without words is found as often as there are words.
    """
    n = len(words.ids)
    edge = [words.ids + 1]  # number 0 stands for the end of a piece
    goes_on = words.followed
    for i in range(1, longest):
        edge.append(np.where(goes_on, np.roll(words.ids, -i) + 1, 0))
        goes_on = goes_on & np.roll(words.followed, -i)
    names = [f"w{i}" for i in range(longest)]
    flows = pa.table([words.language, *edge, np.ones(n, np.int64)], ["language", *names, "n"]).filter(pa.array(words.followed))
    for size in range(longest, 1, -1):
        flows = (flows.group_by(["language", *names[:size]], use_threads=False).aggregate([("n", "sum")])
                 .rename_columns(["language", *names[:size], "n"]))
        whole = flows.filter(pc.greater(flows[names[size - 1]], 0)).combine_chunks()
        yield (size, whole["language"].to_numpy(), [words.known.take(pc.subtract(whole[c], 1).combine_chunks()) for c in names[:size]],
               whole["n"].to_numpy())
    width = len(words.known)
    flow = np.bincount(words.language * np.int64(width) + words.ids)
    found = np.flatnonzero(flow)
    yield 1, found // width, [words.known.take(pa.array(found % width))], flow[found]
    flow = np.bincount(words.language)
    yield 0, np.flatnonzero(flow), [], flow[flow > 0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """Words of the texts in batches of language and text, with the names of their languages."""
    for batch in batches:
        named = batch.column(0).dictionary_encode()
        numbers, at = named.indices.to_numpy(), 0
        for data, bounds in text_slices(batch.column(1), SLICE):
            n = len(bounds) - 1
            words = find_words(data, bounds, numbers[at:at + n])
            at += n
            if len(words.ids):
                yield words, named.dictionary.to_pylist()


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, languages in _slices(batches):
        hashes, n = np.unique(words.pair_hashes(languages)[words.followed[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n, pa.int64())], names=["hash", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent: ShardedFilter, longest: int) -> Iterator[pa.RecordBatch]:
    for words, languages in _slices(batches):
        words.followed[:-1] &= frequent.may_hold(words.pair_hashes(languages))
        for size, language, parts, n in phrase_flows(words, longest):
            phrase = pc.binary_join_element_wise(*parts, " ") if size else pa.array([""] * len(n), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()).take(pa.array(language)), phrase, pa.array(np.full(len(n), size, np.int32)),
                 pa.array(n, pa.int64())], names=["lang", "phrase", "words", "n"])


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of at most ``longest`` words found ``least`` times or more.

    The row without words has the number of all words of its language, however few.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text"))
    path = new_work_path(spark, "frequent-pairs")
    (texts.mapInArrow(_count_pairs, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
     .where(F.col("n") >= least).select("hash", F.lit(0).alias("shard")).write.parquet(path))
    frequent = spark.sparkContext.broadcast(build_filter(spark.read.parquet(path), FILTER_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_phrases(batches, frequent.value, longest)

    path = new_work_path(spark, "frequent-phrases")
    (texts.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words")
     .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(path))
    return spark.read.parquet(path)


def _exact(number: Column | str) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")


def without_inner(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """The phrases of two or more words that stand for themselves.

    A node whose flow runs on along one path, wholly or to ``percent``, is
    compacted into that path: the longer phrase says it all.
    """
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    paths = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("along")))
    stays = F.col("along").isNull() | (100 * _exact("along") < percent * _exact("n"))
    return phrases.where("words > 1").join(paths, ["lang", "phrase"], "left").where(stays).drop("along")


def scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """``candidates`` with ``l``, ``r`` and ``score`` of the cut in two that binds them least.

    The score of a cut is two million times the phrase's count over those of its
    two parts, rounded down; ties go to the shortest first part.
    """
    counts = phrases.where("words > 0")
    first, rest = (counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n)) for name, n in (("first", "l"), ("rest", "r")))
    cuts = (candidates.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                    F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
            .join(first, ["lang", "first"]).join(rest, ["lang", "rest"]))
    score = F.expr("(2000000BD * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return (cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(weakest.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words are bound most closely.

    Returns lang, rank, phrase, a (its count), l, r (those of its two parts), n
    (all words of the language) and score. Letters A to Z count as their small
    ones. Ties in score go to the more frequent phrase, then to the first in
    byte order. Null texts are empty, a null ``lang`` is ``und``, repeated rows
    count each time, and an empty table gives no rows. Other columns are not read.
    """
    phrases = frequent_phrases(docs, least, longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored(without_inner(phrases, percent), phrases).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    totals = phrases.where("words = 0").select("lang", "n")  # one row for each language
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
