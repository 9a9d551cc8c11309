"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

Two 64-bit fingerprints at most d bits apart differ in at most d of their
eight bytes, so at least 8 - d bytes agree at their positions. The index lists
each distinct fingerprint under a few sets of one position fewer, with its bytes
there. The sets are chosen so that whichever d bytes differ, one set has none of
them. Fingerprints that meet have their shared positional bytes tallied; those
that reach the guaranteed minimum are verified by their differing bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contentscope.llm.texts import release_memory
from contentscope.operators.components import connected_components
from contentscope.session import new_work_path

#: Shingle hashes whose bits are counted at once.
_BLOCK = 1 << 15


def text_fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as an unsigned integer; 0 for a text without words."""
    found = text.lower().split()  # on bytes: only ASCII letters and ASCII white space
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3, seed: int = 42) -> Column:
    """Fingerprints as signed 64-bit integers; a null text is like an empty one."""

    def of(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint((t.as_py() or "").encode(), words, seed) for t in texts)
        out = pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))
        release_memory()
        return out

    return F.arrow_udf(of, "long")(text)


def position_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of 7 - ``max_distance`` of the eight byte positions, one of which avoids any ``max_distance`` positions."""
    missed, chosen = set(combinations(range(8), max_distance)), []
    every = list(combinations(range(8), max(1, 7 - max_distance)))
    while missed:
        best = max(every, key=lambda kept: sum(not set(kept) & set(lost) for lost in missed))
        chosen.append(best)
        missed = {lost for lost in missed if set(best) & set(lost)}
    return chosen


def near_fingerprints(fingerprint: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``max_distance`` bits apart.

    A fingerprint has at most 2,080 others within two bits. Unlike texts seldom
    meet in a list, which has the same five bytes for that distance.
    """
    least_shared = 8 - max_distance
    masks = [reduce(add, (255 << 8 * p for p in kept)) for kept in position_sets(max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                        for i, m in enumerate(signed)])
    index = fingerprint.distinct().select("fingerprint", F.explode(entries).alias("entry")).select("fingerprint", "entry.*")
    left, right = (index.select(F.col("fingerprint").alias(name), "positions", "bytes") for name in "ab")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(add, (F.when(F.shiftrightunsigned(differing, 8 * p).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0)
                          for p in range(8)))
    return (left.join(right, ["positions", "bytes"])
            .where((F.col("a") < F.col("b")) & (shared >= least_shared) & (F.bit_count(differing) <= max_distance))
            .select("a", "b").distinct())


def _grouped(docs: DataFrame, words: int, max_distance: int, seed: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, ``digest`` (of the text), ``fingerprint``, ``component`` (its smallest fingerprint) and ``component_id``."""
    spark = docs.sparkSession
    path = new_work_path(spark, "fingerprints")
    docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("digest"),
                fingerprints(F.col(text_column), words, seed).alias("fingerprint")).write.parquet(path)
    marked = spark.read.parquet(path)
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(marked.select("fingerprint"), max_distance))
    linked = nodes.join(groups, nodes.fingerprint == groups.node)
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(smallest, "component").select("node", "component", "group_id")
    nodes = (nodes.join(linked, nodes.fingerprint == linked.node, "left")
             .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"),
                     F.coalesce("group_id", "first_id").alias("component_id")))
    return marked.join(nodes, "fingerprint")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_distance: int = 2, seed: int = 42,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Documents with equal fingerprints are one node of the graph, however many
    they are. Null and empty texts have fingerprint zero and are linked like
    any other. One row is returned for each row, repeated ones too; null ids are
    never the smallest unless all ids of a group are null. Besides the two
    columns only the id is returned, as ``doc_id``.
    """
    return _grouped(docs, words, max_distance, seed, id_column, text_column).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, max_distance: int = 2, seed: int = 42) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Different texts that share a ``doc_id`` are different documents. Should a
    group's smallest id repeat, one of its rows stays. All columns are kept.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")  # a null id comes last
    first = (_grouped(docs, words, max_distance, seed, "doc_id", "text").groupBy("component").agg(F.min(order).alias("first"))
             .select(F.col("first.doc_id").alias("__first"), F.col("first.digest").alias("__first_digest")))
    marked = docs.withColumn("__digest", F.xxhash64("text"))
    once = marked.join(first, marked["doc_id"].eqNullSafe(first["__first"])
                       & (marked["__digest"] == first["__first_digest"]), "left_semi")
    return once.dropDuplicates(["doc_id", "__digest"]).drop("__digest")
