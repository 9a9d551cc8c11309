"""Spelling variants: words one edit apart, grouped under their common form.

All edits of each word are generated as hashes in numpy and looked up in Bloom
filters of the vocabulary, one for each word length. Only those that a filter
may hold are written out as words and shuffled to an exact join with the
vocabulary, which removes the filters' errors. A pair of words is probed from
one side only: a longer word loses a letter, and of two words of one length the
later one gets a smaller letter.

The filters have a largest size. A vocabulary that needs more is split by hash
and probed one part after the other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.llm.bloom import BITS_PER_KEY, MAX_SHARDS, ShardedFilter, build_filter, mixed
from contentscope.session import new_work_path

#: Letters of words, as a character class; all lie below U+0100.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18
#: Largest size of the filters that are broadcast at once.
FILTER_BYTES = 1 << 25
#: Letters of words whose edits are generated at once; a longer word is taken alone.
PROBED_LETTERS = 1 << 14

_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_FACTOR = 6364136223846793005
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def count_words(docs: DataFrame, least_letters: int = 7, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of all maximal runs of letters with at least ``least_letters``, A to Z as small letters."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                               names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update(run.findall((text.as_py() or "").encode().lower().decode()))  # on bytes: A to Z only
                if len(found) >= COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words back to back, and where each word begins and ends."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))


def _sums(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The factor of each letter's place in its word, and running sums of letters times factors."""
    places = np.arange(len(letters)) - np.repeat(bounds[:-1], np.diff(bounds))
    factors = np.full(int(places.max(initial=0)) + 1, _FACTOR, np.uint64)
    factors[0] = 1
    weights = np.multiply.accumulate(factors)[places]
    return weights, np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[letters] * weights, dtype=np.uint64)))


def _shard(lengths: np.ndarray) -> np.ndarray:
    return np.minimum(lengths, MAX_SHARDS - 1)


def word_hashes(words: pa.Array) -> pa.Array:
    letters, bounds = _letters(words)
    _, sums = _sums(letters, bounds)
    return pa.array(mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))


def probe_edits(words: pa.Array, known: ShardedFilter, alphabet: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Edits that ``known`` may hold: the number of the edited word, and the edit.

    Edits are all words with one letter less, and those with one letter replaced by a smaller one of ``alphabet``.
    """
    letters, bounds = _letters(words)
    lengths = np.diff(bounds)
    word = np.repeat(np.arange(len(words)), lengths)
    weights, sums = _sums(letters, bounds)
    whole = (sums[bounds[1:]] - sums[bounds[:-1]])[word]
    size = _shard(lengths)[word]

    before = sums[:-1] - sums[bounds[:-1]][word]
    after = whole - before - _CODES[letters] * weights  # moves one place to the front
    first = np.concatenate(([True], (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])))  # one of equal neighbours
    dropped = np.flatnonzero(known.may_hold(mixed(before + after * _INVERSE), _shard(lengths - 1)[word]) & first & (lengths[word] > 1))
    found, edits, texts = [word[dropped]], [], words.to_pylist()
    place = np.arange(len(letters)) - bounds[:-1][word]
    for w, at in zip(word[dropped].tolist(), place[dropped].tolist()):
        edits.append(texts[w][:at] + texts[w][at + 1:])
    for letter in alphabet:
        larger = np.flatnonzero(letters > letter)
        hashes = whole[larger] + (_CODES[letter] - _CODES[letters[larger]]) * weights[larger]
        hits = larger[known.may_hold(mixed(hashes), size[larger])]
        found.append(word[hits])
        for w, at in zip(word[hits].tolist(), place[hits].tolist()):
            edits.append(texts[w][:at] + chr(letter) + texts[w][at + 1:])
    return np.concatenate(found), edits


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that are one edit apart: ``word``, ``n``, ``near``, ``near_n``, each pair once.

    An edit inserts, deletes or replaces one letter. ``words`` are distinct, and it pays to have them stored.
    """
    spark = words.sparkSession
    path = new_work_path(spark, "word-hashes")
    letters = F.array_distinct(F.split("word", ""))
    words.select(F.arrow_udf(word_hashes, "long")("word").alias("hash"),
                 F.least(F.length("word"), F.lit(MAX_SHARDS - 1)).alias("shard")).write.parquet(path)
    hashes = spark.read.parquet(path)
    used = words.select(F.explode(letters).alias("letter")).distinct().where("letter <> ''").collect()  # at most 256
    alphabet = np.sort(np.array([ord(row[0]) for row in used], np.uint8))
    parts = max(1, math.ceil(hashes.count() * BITS_PER_KEY / 8 / FILTER_BYTES))
    path = new_work_path(spark, "edits")
    for part in range(parts):
        known = spark.sparkContext.broadcast(build_filter(hashes.where(F.pmod("hash", F.lit(parts)) == part), FILTER_BYTES))

        def probe(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = np.cumsum(pc.utf8_length(batch.column(0)).to_numpy())
                at = 0
                while at < len(batch):
                    done = ends[at - 1] if at else 0
                    end = max(at + 1, int(np.searchsorted(ends, done + PROBED_LETTERS, "right")))
                    some = batch.slice(at, end - at)
                    of, edits = probe_edits(some.column(0), known.value, alphabet)
                    of = pa.array(of, pa.int64())
                    yield pa.RecordBatch.from_arrays([some.column(0).take(of), some.column(1).take(of), pa.array(edits, pa.string())],
                                                     names=["word", "n", "near"])
                    at = end

        words.select("word", "n").mapInArrow(probe, "word string, n long, near string").write.mode("append").parquet(path)
    exact = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return spark.read.parquet(path).distinct().join(exact, "near").select("word", "n", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``form`` from each word ends. Each form is more frequent than its word.

    Every step doubles the part of the chain that is known, so few are needed.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = new_work_path(spark, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                   F.col("further").isNotNull().alias("moved")).write.parquet(path)
        stepped = spark.read.parquet(path)
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """Groups words that are one edit apart under their most frequent form.

    ``words`` has distinct words of ``LETTERS`` as ``word`` and their counts as
    ``n``. Those found ``least`` times or more are returned with ``form``: the
    most frequent word that is one edit away (the first in order, if several
    are), if it is at least ``times`` as frequent, else null; ``root``: the end
    of the chain of forms, or the word itself; ``n_near``: how many words are
    one edit away; and ``form_n``, the form's count. Null and empty words are
    left out, other columns are not read, and an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants, or chains would have no end")
    spark = words.sparkSession
    path = new_work_path(spark, "vocabulary")
    words.where((F.col("n") >= least) & (F.length("word") > 0)).select("word", "n").write.parquet(path)
    vocabulary = spark.read.parquet(path)
    pairs = near_words(vocabulary)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                                          F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    path = new_work_path(spark, "word-neighbours")
    both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).write.parquet(path)
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    near = spark.read.parquet(path).select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                                           F.when(frequent, -F.col("best.minus_n")).alias("form_n"))
    roots = follow_forms(near.where("form is not null"))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    "form_n"))
