"""Operators that compare rows with each other or fill sequences, against brute force on small tables."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contentscope.llm import line_dedup, packing, simhash, site_quality, vector_dedup, warc
from contentscope.llm.jobs import SEQUENCE_VOCABULARY
from contentscope.operators.components import connected_components


def smallest_reachable(n: int, links: set[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    order = rng.sample(range(40), 40)
    links = set(zip(order, order[1:])) | {(50, i) for i in range(51, 60)} | {(70, 70), (71, 72), (72, 71), (71, 72)}
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(a, b) for a, b in links], "a long, b long")).collect()}
    root = smallest_reachable(80, links)
    assert found == {i: root[i] for i in {n for link in links for n in link} - {70}}


def test_packing_places_every_token_once(spark, odd_texts, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], SEQUENCE_VOCABULARY)
    docs = odd_texts.where("doc_id <> 1").unionByName(corpus.select((F.col("doc_id") + 1000).alias("doc_id"), "text"))
    with open(path, encoding="utf-8") as f:
        pieces = packing.pack_documents(docs, f.read()).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        parts = sorted(by_doc[row["doc_id"]], key=lambda p: p["start"])
        assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == ids
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        lengths = [p["length"] for p in parts]
        assert [p["offset"] for p in parts] == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) <= 1024
        padding += 1024 - sum(lengths)
    assert padding < 1024 * docs.rdd.getNumPartitions()


def test_packing_balances_costs():
    lengths = np.random.default_rng(1).integers(1, 1024, 500)
    placed, cost = packing.balance(lengths, 1024)
    assert len(cost) == -(-lengths.sum() // 1024)
    assert len(placed) < len(lengths) + len(cost)
    for piece, length in enumerate(lengths):
        parts = sorted((start, part) for p, start, part, _, _ in placed if p == piece)
        assert sum(part for _, part in parts) == length and parts[0][0] == 0
    assert packing.balance(np.array([], np.int64), 1024)[0] == []


def test_packing_an_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], SEQUENCE_VOCABULARY), encoding="utf-8") as f:
        assert packing.pack_documents(spark.createDataFrame([], "doc_id int, text string"), f.read()).count() == 0


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_equal_brute_force(spark, odd_texts, corpus):
    docs = odd_texts.where("text is null or length(text) < 50000").unionByName(corpus.select((F.col("doc_id") + 100).alias("doc_id"), "text"))
    docs = docs.withColumn("fingerprint", F.lit("clash")).withColumn("node", F.lit(1))
    rows = [(r["doc_id"], plain_fingerprint(r["text"] or "")) for r in docs.collect()]
    links = {(i, j) for i, (_, a) in enumerate(rows) for j, (_, b) in enumerate(rows[:i]) if (a ^ b).bit_count() <= 2}
    root = smallest_reachable(len(rows), links)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[root[i]].append(doc_id)
    expected = sorted((str(d), f"{f:016x}", min((x for x in groups[root[i]] if x is not None), default=None))
                      for i, (d, f) in enumerate(rows))
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in found) == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted({str(e[2]) for e in expected})


def test_one_document_of_each_group_stays_though_ids_repeat(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "green", "blue")]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (7, texts[1]), (None, texts[2]), (8, texts[2]), (9, texts[0].upper())]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(5, texts[0]), (5, texts[1]), (8, texts[2])])


def test_close_fingerprints_are_found_whatever_bits_differ(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(30):
        base = rng.getrandbits(64)
        values |= {base, base ^ 1 << rng.randrange(64), base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed * 2], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def plain_repeats(docs: list[tuple[int, str]], min_words: int) -> set[tuple[int, int]]:
    """Lines of runs that occurred before, by comparing all runs of worded lines."""
    runs = []
    for doc_id, text in docs:
        lines = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip(" ")]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split(" ")) for _, line in lines[a:b]) >= min_words:
                    runs.append((tuple(line for _, line in lines[a:b]), (doc_id, lines[a][0]),
                                 range(lines[a][0], lines[b - 1][0] + 1)))
    first = {}
    for content, place, _ in runs:
        first[content] = min(first.get(content, place), place)
    return {(place[0], i) for content, place, numbers in runs if place > first[content] for i in numbers}


@pytest.mark.parametrize("seed", range(6))
def test_repeated_passages_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(7)] + [""]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(12)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["number"]) for r in line_dedup.repeated_lines(df, min_words=8).collect()}
    assert found == plain_repeats(docs, 8)
    kept = line_dedup.drop_repeated_passages(df, min_words=8).collect()
    for row, (_, text) in zip(sorted(kept), docs):
        left = [line for i, line in enumerate(text.split("\n")) if (row["doc_id"], i) not in found]
        assert row["text"] == "\n".join(left)
        assert row["n_removed_lines"] == len(text.split("\n")) - len(left)
    lines = lambda texts: {line for t in texts for line in t.split("\n") if line}
    assert lines(r["text"] for r in kept) == lines(t for _, t in docs)


def test_line_dedup_of_odd_rows(spark, odd_texts):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = odd_texts.unionByName(spark.createDataFrame(
        [(900, f"start\n{passage}\nend"), (901, f"{passage}\nend\nown"), (None, passage), (901, None)], "doc_id long, text string"))
    docs = docs.withColumn("number", F.lit("x")).withColumn("n_removed_lines", F.lit("x"))
    found = line_dedup.drop_repeated_passages(docs)
    assert found.columns == docs.columns and found.count() == docs.count()
    texts = {r["text"] for r in found.where("doc_id in (900, 901)").collect()}
    assert texts == {"start\nend", "own", None}
    assert found.where("doc_id is null and text like 'word0%'").count() == 1
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_line_dedup_stays_in_the_engine(spark, corpus):
    plan = line_dedup.drop_repeated_passages(corpus)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_site_quality_on_held_out_labels(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    classifier = site_quality.fit_on_labels(docs, labels.where(~held_out))
    rows = (site_quality.judge_documents(docs, classifier).join(labels.where(held_out), "doc_id")
            .select("quality", "site_quality.kept").collect())
    good = [r["kept"] for r in rows if r["quality"]]
    poor = [r["kept"] for r in rows if not r["quality"]]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.2


def test_sparse_sites_shrink_towards_the_corpus(spark):
    rows = [("big", "a", 0.1)] * 200 + [("fine", "a", 0.9)] * 200 + [("new", "a", 0.1), (None, None, 0.9)]
    found = {r["site"]: r for r in site_quality.site_posteriors(
        spark.createDataFrame(rows, "site string, section string, p double")).collect()}
    assert found["big"]["site_prior"] < 0.15 < found["new"]["site_prior"] < 0.5 < found[None]["site_prior"] < found["fine"]["site_prior"]


def test_site_quality_of_odd_rows(spark, odd_texts):
    docs = odd_texts.withColumn("source", F.when(F.col("doc_id") > 3, "s")).withColumn("lang", F.lit(None).cast("string"))
    docs = docs.withColumn("site", F.lit(1)).withColumn("p", F.lit(1))
    labels = spark.createDataFrame([(4, 1), (5, None), (None, 1)], "doc_id long, quality int")
    classifier = site_quality.fit_on_labels(docs, labels)
    judged = site_quality.judge_documents(docs, classifier)
    assert judged.columns == [*docs.columns, "site_quality"]
    assert judged.count() == docs.count() and judged.where("site_quality.kept is null").count() == 0
    assert site_quality.judge_documents(docs.limit(0), site_quality.fit_on_labels(docs, labels.limit(0))).count() == 0


def plain_vector_links(rows: list[tuple], min_cosine: float) -> list[tuple]:
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) for _, v in rows]
    links, counts = set(), [0] * len(rows)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if usable[i] and usable[j] and len(a) == len(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= min_cosine:
                    links.add((i, j))
                    counts[i] += 1
                    counts[j] += 1
    root = smallest_reachable(len(rows), links)
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted((str(v), n, str(least[r])) for (v, _), n, r in zip(rows, counts, root))


@pytest.mark.parametrize("block", [vector_dedup.BLOCK, 7])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16)).astype(np.float32)
    near = [b + rng.normal(size=16, scale=0.05).astype(np.float32) for b in base[:3] for _ in range(25)]
    vectors = [x.tolist() for x in [*base, *near, *base[:5], base[7] * 3]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd])] + [(3, vectors[3]), (None, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("node", F.lit("x"))
    found = vector_dedup.near_duplicate_vectors(df).collect()
    assert sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"])) for r in found) == plain_vector_links(rows, 0.95)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_links_in_a_dense_group_are_found(spark):
    rng = np.random.default_rng(0)
    around = rng.normal(size=(3000, 64))
    around *= (1 / 0.925 - 1) ** 0.5 / np.linalg.norm(around, axis=1, keepdims=True)
    around[:, 0] += 1  # cosines of about 0.925 to each other
    vectors = np.concatenate((around, rng.normal(size=(6000, 64))))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = vector_dedup.near_duplicate_vectors(df).agg(F.sum("n_links")).first()[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert found >= 0.95 * ((unit @ unit.T >= 0.95).sum() - len(unit))


def test_no_vectors(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_derived_records_lead_back_to_their_response(spark):
    body = "<html><body><nav>Menu</nav><p>Grüße &amp; mehr</p></body></html>".encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nETag: \"x\"\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://a.com/", "2025-01-01T00:00:00Z", block), (None, None, None, None), ("<urn:uuid:3>", "u", None, b"no headers")]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary").withColumn("record", F.lit(1))
    found = warc.derive_records(df).collect()
    assert [r["record_type"] for r in found] == ["metadata", "conversion"] * 3
    assert len({r["record_id"] for r in found}) == 6
    for r in found:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        assert lines[0] == "WARC/1.1"
        headers = dict(line.split(": ", 1) for line in lines[1:])
        content = rest[:int(headers["Content-Length"])]
        assert rest[len(content):] == b"\r\n\r\n"
        assert headers.get("WARC-Refers-To") == r["refers_to"] and headers["WARC-Block-Digest"] == warc.digest(content) == r["block_digest"]
    text = bytes(found[1]["record"]).decode().split("\r\n\r\n")[1]
    assert text == "Menu\nGrüße & mehr"
    metadata = bytes(found[0]["record"]).decode()
    assert 'http-header-etag: "x"' in metadata and f"source-payload-digest: {warc.digest(body)}" in metadata
    assert warc.derive_records(df.limit(0)).count() == 0


def test_encoded_bodies_give_their_text():
    page = "<html><head><title>A title</title></head><body><nav>Menu</nav><p>Größe</p></body></html>".encode()
    text, packed = "A title\nMenu\nGröße", gzip.compress(page)

    def chunked(body: bytes) -> bytes:
        return b"".join(b"%X;x=y\r\n%s\r\n" % (len(part), part) for part in (body[:20], body[20:])) + b"0\r\n\r\n"

    zipped, in_chunks = ("Content-Encoding", "gzip"), ("Transfer-Encoding", "chunked")
    for headers, body in [([], page), ([zipped], packed), ([in_chunks], chunked(page)), ([zipped, in_chunks], chunked(packed)),
                          ([("content-encoding", "deflate")], zlib.compress(page)), ([zipped, in_chunks], page)]:
        assert warc.body_text(headers, body) == text
