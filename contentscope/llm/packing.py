"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

The cost of a piece is estimated as linear plus quadratic in its tokens (feed-
forward and attention work). Pieces are placed in descending order, each into
the lowest-cost sequence that still has room for it. Every task packs its own
rows, group by group, so nothing is shuffled and no group outgrows a task.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.llm.texts import release_memory

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of so much white space are encoded by themselves. The encoder's pattern fails on much longer ones.
LONG_GAP = 1 << 16

#: Tokens of partial pieces that are packed together.
GROUP_TOKENS = 1 << 19

SCHEMA = ("doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, sequence_cost double")


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """An encoder with the vocabulary, added tokens and ids of a byte-level BPE ``tokenizers`` file (its JSON text)."""
    import tiktoken

    spec = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    long_gap = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_GAP},}}")

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for gap in long_gap.finditer(text) if len(text) >= LONG_GAP else ():
            # The last blank belongs to the word after it, as the pattern has it.
            end = gap.end() if gap.end() == len(text) or text.startswith(tuple(added), gap.end()) else gap.end() - 1
            parts += [encoding.encode_to_numpy(text[at:gap.start()], allowed_special="all"),
                      np.array(encoding._encode_single_piece(text[gap.start():end]), np.uint32)]
            at = end
        rest = encoding.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest

    return encode


def balance(lengths: np.ndarray, capacity: int, linear: float = 1.0,
            quadratic: float = 1 / 1024) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """Places pieces in as few sequences as their tokens fill.

    Returns (piece, start in the piece, length, sequence, offset) for each
    placed part, and the cost of each sequence. A piece is cut only when no
    sequence has room for all of it.
    """
    n = -(-int(lengths.sum()) // capacity)
    room, cost, placed = np.full(n, capacity), np.zeros(n), []
    waiting = [(-int(length), piece, 0) for piece, length in enumerate(lengths) if length]
    heapq.heapify(waiting)  # a cut piece's rest goes back in order of its length
    while waiting:
        length, piece, start = heapq.heappop(waiting)
        length = -length
        fits = np.flatnonzero(room >= length)
        at = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
        part = min(length, int(room[at]))
        placed.append((piece, start, part, at, capacity - int(room[at])))
        room[at] -= part
        cost[at] += linear * part + quadratic * part * part
        if part < length:
            heapq.heappush(waiting, (part - length, piece, start + part))
    return placed, cost


def _pack(batches: Iterator[pa.RecordBatch], encode: Callable[[str], np.ndarray], capacity: int, end_id: int,
          linear: float, quadratic: float, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_cost"]
    sequence = TaskContext.get().partitionId() << 40
    full_cost = linear * capacity + quadratic * capacity * capacity
    partial: list[tuple[object, int, np.ndarray, int]] = []
    rows: list[tuple] = []
    held = written = 0

    def flush() -> pa.RecordBatch:
        nonlocal sequence, rows, held, written
        placed, cost = balance(np.array([len(p[2]) for p in partial], np.int64), capacity, linear, quadratic)
        for piece, start, length, at, offset in placed:
            doc_id, before, ids, total = partial[piece]
            rows.append((doc_id, before + start, length, ids[start:start + length].tobytes(), total,
                         sequence + at, offset, cost[at]))
        sequence += len(cost)
        partial.clear()
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3, pa.float64()]
        rows, held, written = [], 0, 0
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
            whole = len(ids) - len(ids) % capacity
            for start in range(0, whole, capacity):
                rows.append((doc_id, start, capacity, ids[start:start + capacity].tobytes(), len(ids), sequence, 0,
                             full_cost))
                sequence += 1
            if whole < len(ids):
                partial.append((doc_id, whole, ids[whole:].copy(), len(ids)))
            held += len(ids) - whole
            written += whole
            if held >= GROUP_TOKENS or written >= 4 * GROUP_TOKENS:
                yield flush()
        release_memory()
    yield flush()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0,
                   linear: float = 1.0, quadratic: float = 1 / 1024, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Training sequences of at most ``capacity`` tokens, one row for each piece of a document in them.

    ``vocabulary`` is the text of a byte-level BPE ``tokenizers`` file. A
    document is its ids and then ``end_id``; each id lies in exactly one piece.
    ``ids`` holds them as little-endian unsigned 32-bit integers, ``start`` is
    the number of the document's ids before the piece, and the pieces of a
    sequence follow each other at ``offset`` without gaps.

    A null or empty text gives just ``end_id``. Repeated rows are packed as
    often as they occur; a null id stays null. Other columns are not read. An
    empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = docs.select(F.col(id_column), F.col(text_column))
    kind = rows.schema[0].dataType
    arrow_kind = to_arrow_type(kind)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack(batches, byte_level_encoder(shared.value), capacity, end_id, linear, quadratic, arrow_kind)

    return rows.mapInArrow(pack, SCHEMA.format(id_type=kind.simpleString()))
