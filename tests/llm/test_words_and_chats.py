"""Spelling variants, phrases and formatted chats against plain versions of the same rules.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from contentscope.llm import bloom, chat_format, phrases, spelling
from contentscope.llm.chat_format import Turn
from pyspark.sql import functions as F

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_filter_never_denies_its_keys(spark):
    keys = bloom.mixed(np.arange(5000, dtype=np.uint64))
    shards = np.arange(5000) % bloom.MAX_SHARDS
    rows = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys.view(np.int64), shards)], "hash long, shard int")
    others = bloom.mixed(np.arange(5000, 50_000, dtype=np.uint64))
    for most_bytes, errors in ((1 << 20, 0.02), (256, 1.0)):
        known = bloom.build_filter(rows, most_bytes)
        assert known.may_hold(keys, shards).all()
        assert known.may_hold(others, np.arange(45_000) % bloom.MAX_SHARDS).mean() <= errors
    nothing = bloom.build_filter(rows.limit(0), 1 << 20)
    assert not nothing.may_hold(keys, shards).any()


def plain_variants(counts: dict[str, int], times: int) -> dict[str, tuple]:
    def is_near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


@pytest.fixture(scope="module")
def word_counts():
    chosen = random.Random(3)
    words = {"".join(chosen.choices("abé", k=chosen.randint(1, 6))): 1 for _ in range(300)}
    counts = {w: chosen.choice([2, 3, 20, 30, 200, 2000, 40_000]) for w in words}
    return counts | {"z" * 3000: 500, "z" * 2999: 5, "z" * 1500 + "y" + "z" * 1499: 2}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 200])  # the small one takes several parts
def test_spelling_variants_match_all_pairs(spark, monkeypatch, word_counts, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rows = [(w, n, "x") for w, n in word_counts.items()] + [("once", 1, "x"), (None, 9, "x"), ("", 9, "x")]
    out = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, near string")).collect()
    assert {r["word"]: tuple(r[1:]) for r in out} == plain_variants(word_counts, 10)


def test_words_are_whole_runs_of_letters(spark, odd_texts):
    found = {r["word"]: r["n"] for r in spelling.count_words(odd_texts, 4).collect()}
    runs = Counter(run.translate(ASCII_LOWER) for row in odd_texts.collect() for run in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""))
    assert found == {run: n for run, n in runs.items() if len(run) >= 4}
    assert spelling.spelling_variants(spelling.count_words(odd_texts.limit(0))).count() == 0


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                for size in range(1, min(4, len(words) - i) + 1):
                    counts["und" if lang is None else lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], n)
        scores = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < 80 * a:
                cuts = ((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                score, k = min(cuts)
                scores.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        total = sum(n for p, n in found.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark, odd_texts, corpus, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 1 << 12)  # several slices a batch
    docs = (corpus.select("lang", "text").unionByName(odd_texts.select(F.lit(None).cast("string").alias("lang"), "text"))
            .withColumn("phrase", F.lit("x")).withColumn("n", F.lit(1)))
    expected = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 5, 50)
    assert len(expected) > 100
    assert sorted(map(tuple, phrases.collocations(docs, least=5, top=50).collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    big = 4 * 10**18
    counts = spark.createDataFrame([("x", "a", 1, big), ("x", "b", 1, big), ("x", "a b", 2, big - 1)],
                                   "lang string, phrase string, words int, n long")
    row = phrases.scored(phrases.without_inner(counts), counts).first()
    assert row["score"] == 2_000_000 * (big - 1) // (2 * big) == 999_999


MARKED = ["", " ", "plain", "</s>", "[INST] ok [/INST]", "\\[INST]", "\\\\</s>", "ends with \\", "[INST", "]</s>[SAYS]", "[/TURN] [TURN] a [SAYS] b",
          " [/INST]", "\\", "[SYS] [/SYS]\n\\[/SYS]", "</s></s>"]


def test_every_mixture_of_turns_reads_back():
    chosen = random.Random(5)
    roles = ["user", "assistant", "system", "tool", "", "[SAYS] x", "\\</s>"]
    for _ in range(2000):
        turns = [Turn(chosen.choice(roles), "".join(chosen.choices(MARKED, k=chosen.randint(0, 3)))) for _ in range(chosen.randint(0, 5))]
        text, spans = chat_format.format_turns(turns)
        assert chat_format.parse(text) == turns
        assert [chat_format.unescape(text[a:b]) for a, b in spans] == [t.text for t in turns if t.role == "assistant"]


def test_texts_without_marks_stay_as_they_are():
    assert chat_format.format_turns([Turn("user", "a\\b"), Turn("assistant", "c")])[0] == "[INST] a\\b [/INST] c </s>"
    assert chat_format.parse("[INST] a") is None and chat_format.parse("a </s>") is None


def test_conversation_digests(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_TURNS", 3)
    monkeypatch.setattr(chat_format, "ROW_CHARS", 40)
    chosen = random.Random(7)
    rows = [(c, t, chosen.choice(["user", "assistant", None]), chosen.choice([*MARKED, None]), "extra")
            for c in (1, 2, None) for t in [None, None, *range(-2, 12), 4, 4]]
    chats = spark.createDataFrame(rows + [rows[3]] * 2, "conv_id long, turn long, role string, text string, part string")
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(chats)).collect()}
    assert set(found) == {1, 2, None}
    for conversation, row in found.items():
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x, _ in rows + [rows[3]] * 2 if c == conversation))
        said = "".join(x for *_, r, x in turns if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for *_, r, x in turns)
        assert tuple(row)[1:5] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                                   hashlib.sha256(said.encode()).hexdigest())
    assert chat_format.conversation_digests(chat_format.format_conversations(chats.limit(0))).count() == 0
