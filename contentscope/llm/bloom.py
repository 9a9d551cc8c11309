"""Blocked Bloom filters of a bounded size, built by Spark and probed in numpy.

Each key sets a few bits of one 64-bit block. A filter has a section of blocks
for each shard of the keys, so that keys of different shards never meet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that a key sets in its block.
KEY_BITS = 5
#: Space for each key, as long as the filter keeps within its largest size.
BITS_PER_KEY = 20
#: Shards are numbered below this. The last one is for the longest keys, whose false hits cost most, and has more space.
MAX_SHARDS = 64
LAST_SHARD_SPACE = 16


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class ShardedFilter:
    """``starts[s]`` to ``starts[s + 1]`` are the blocks of shard ``s``."""

    starts: np.ndarray
    blocks: np.ndarray

    def may_hold(self, hashes: np.ndarray, shards: np.ndarray | int = 0) -> np.ndarray:
        """False only for keys that are surely not in the filter."""
        size = self.starts[np.add(shards, 1)] - self.starts[shards]
        at = (hashes >> np.uint64(32)).astype(np.int64) % np.maximum(size, 1) + self.starts[shards]
        bits = np.zeros(len(hashes), np.uint64)
        for i in range(KEY_BITS):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
        return (self.blocks[np.minimum(at, len(self.blocks) - 1)] & bits == bits) & (size > 0)


def build_filter(keys: DataFrame, most_bytes: int) -> ShardedFilter:
    """A filter of the distinct rows of ``keys``: ``hash`` (64 well-mixed bits) and ``shard`` (below ``MAX_SHARDS``).

    It never takes more than about ``most_bytes``. More keys than fit well make
    it answer "maybe" more often; it still never denies a key that it holds.
    ``keys`` is read twice.
    """
    counts = np.zeros(MAX_SHARDS, np.int64)
    for shard, n in keys.groupBy("shard").count().collect():  # at most MAX_SHARDS rows
        counts[shard] = n
    counts[-1] *= LAST_SHARD_SPACE
    wanted = -(-counts * BITS_PER_KEY // 64)
    scale = min(1.0, most_bytes / 8 / max(1, int(wanted.sum())))
    sizes = np.where(counts > 0, np.maximum(1, (wanted * scale).astype(np.int64)), 0)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    blocks = np.zeros(max(1, int(starts[-1])), np.uint64)
    start, size = (F.element_at(F.array(*map(F.lit, values.tolist())), F.col("shard") + 1) for values in (starts[:-1], sizes))
    bits = reduce(lambda a, b: a.bitwiseOR(b), (
        F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {6 * i}) & 63L))") for i in range(KEY_BITS)))
    found = (keys.select((F.shiftrightunsigned("hash", 32) % size + start).alias("block"), bits.alias("bits"))
             .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())  # at most one row for each block
    blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return ShardedFilter(starts, blocks)
