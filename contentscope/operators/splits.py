"""Train/test splits and folds that keep clients apart and class shares intact.

Every assignment is driven by a seeded MD5 order of an id, which is a pure
function of the row: reruns, repartitioning or a recomputed partition after a
lost executor give the same split. Exact quotas (k clients, round(f * rows)
per class) come from distributed row numbers, never from a single-task window
or a driver-side shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.operators.ordering import asc, global_row_number

DEFAULT_SEED = 42


def seeded_hash(key: Column, seed: int = DEFAULT_SEED, salt: str = "") -> Column:
    """MD5 hex of ``<seed>:<salt><key>``: a fixed pseudo-random order of ids."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}"), key.cast("string")))


def client_key(c: Column) -> Column:
    """Client id with null or empty text treated as 'unknown'."""
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def client_order(df: DataFrame, client: str = "client_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct clients with their 1-based position in the seeded order: ``(_client, _client_rank)``."""
    clients = df.select(client_key(F.col(client)).alias("_client")).distinct().withColumn(
        "_client_hash", seeded_hash(F.col("_client"), seed))
    ranked = global_row_number(clients, [asc("_client_hash"), asc("_client")], "_client_rank")
    return ranked.select("_client", "_client_rank")


def client_folds(df: DataFrame, k: int = 5, client: str = "client_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row with ``fold`` in 0..k-1; every client in one fold, fold sizes in clients differ by at most 1."""
    order = client_order(df, client, seed).select("_client", ((F.col("_client_rank") - 1) % k).cast("int").alias("fold"))
    return (df.withColumn("_client", client_key(F.col(client)))
            .join(order, "_client").drop("_client"))


def stratified_split(df: DataFrame, label: str, key: str, frac: float = 0.2, seed: int = DEFAULT_SEED,
                     split_col: str = "split") -> DataFrame:
    """Exactly round(frac * class rows) rows of each label class are 'test', chosen by a seeded order.

    One distributed row number over (label, hash, key) ranks every class at
    once; the class offsets and quotas are a few driver-side integers.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    offsets, quotas, before = {}, {}, 0
    for value in sorted(counts, key=lambda v: (v is not None, v)):
        offsets[value], quotas[value] = before, int(round(frac * counts[value]))
        before += counts[value]
    hashed = df.withColumns({"_strat_label": F.coalesce(F.col(label).cast("long"), F.lit(-1)),
                             "_strat_hash": seeded_hash(F.col(key), seed)})
    ranked = global_row_number(hashed, [asc("_strat_label"), asc("_strat_hash"), asc(key)], "_strat_rank")
    is_test = F.lit(False)
    for value in counts:
        lab = F.col(label).isNull() if value is None else (F.col(label) == F.lit(value))
        is_test = is_test | (lab & (F.col("_strat_rank") - F.lit(offsets[value]) <= F.lit(quotas[value])))
    return ranked.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop(
        "_strat_label", "_strat_hash", "_strat_rank")


def client_holdout(df: DataFrame, label: str = "is_declining_label", key: str = "content_id",
                   client: str = "client_id", frac: float = 0.2, min_clients: int = 5,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole clients held out as 'test'; a stratified row split when that is impossible.

    With at least ``min_clients`` clients, the first max(1, round(frac * n))
    clients of the seeded order are test and ``scheme`` is 'client_holdout'.
    With fewer clients, or when either side lacks a label class, rows are
    split per class instead ('stratified_row_holdout').
    """
    order = client_order(df, client, seed)
    n_clients = order.count()
    if n_clients >= min_clients:
        n_test = max(1, int(round(frac * n_clients)))
        test_clients = order.select("_client", (F.col("_client_rank") <= n_test).alias("_is_test"))
        assigned = (df.withColumn("_client", client_key(F.col(client)))
                    .join(test_clients, "_client")
                    .withColumn("split", F.when(F.col("_is_test"), "test").otherwise("train"))
                    .drop("_client", "_is_test"))
        sides = assigned.groupBy("split").agg(F.count_distinct(label).alias("_classes")).collect()
        classes = {r["split"]: r["_classes"] for r in sides}
        if classes.get("train", 0) >= 2 and classes.get("test", 0) >= 2:
            return assigned.withColumn("scheme", F.lit("client_holdout"))
    return stratified_split(df, label, key, frac, seed).withColumn("scheme", F.lit("stratified_row_holdout"))
