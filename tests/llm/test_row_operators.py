"""Operators that treat each text, page or URL by itself, against plain versions of their definitions."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contentscope.llm import bpe, html_text, quality_rules, url_filter
from contentscope.llm.jobs import SITE_RULES, WORD_VOCABULARY

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_repetition(text: str) -> dict:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words)}


def plain_ngram_share(text: str, n: int) -> float:
    words = WORD.findall(text)
    grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    first: dict = {}
    covered = {j for i, g in enumerate(grams) if first.setdefault(g, i) < i for j in range(i, i + n)}
    return sum(len(words[j]) for j in covered) / max(1, sum(map(len, words)))


def test_repetition_equals_plain_counts(odd_texts, corpus):
    docs = odd_texts.unionByName(corpus.select("doc_id", "text"))
    rows = docs.select("text", quality_rules.repetition(F.col("text")).alias("r")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text, found = row["text"] or "", row["r"].asDict()
        assert {k: found[k] for k in plain_repetition(text)} == plain_repetition(text)
        shares = {n: plain_ngram_share(text, n) for n in quality_rules.NGRAM_SHARES}
        assert found["dup_ngram_share"] == pytest.approx(shares[5])
        assert found["kept"] == (not found["base_failed"] and found["dup_line_share"] <= quality_rules.LINE_SHARE
                                 and all(shares[n] <= limit for n, limit in quality_rules.NGRAM_SHARES.items()))


def test_repetition_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "text string").select(quality_rules.repetition(F.col("text")).alias("r"))
    assert empty.select("r.*").columns == list(quality_rules.COLUMNS) and empty.count() == 0


def test_tokens_equal_the_tokenizers_library(spark, odd_texts, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    with open(path, encoding="utf-8") as f:
        coded = bpe.encode_and_decode(spark, F.col("text"), f.read())
    tokenizer = Tokenizer.from_file(path)
    docs = odd_texts.unionByName(corpus.select("doc_id", "text"))
    for row in docs.select("text", coded.alias("c")).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["c"]["token_ids"] == " ".join(map(str, ids))
        assert row["c"]["n_tokens"] == len(ids)
        assert row["c"]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_backtracking_equals_merging():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "abc", "cab", "aa", "aab", "ca"])}
    merges = [("b", "c"), ("a", "b"), ("a", "a"), ("c", "ab"), ("a", "bc"), ("aa", "b"), ("c", "a")]
    encoder = bpe.WordEncoder(vocabulary, merges)
    from itertools import product
    for n in range(1, 8):
        for letters in product("abc", repeat=n):
            word = "".join(letters)
            assert encoder.encode(word) == [vocabulary[t] for t in encoder.merge(word)], word


PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div><header>Site name</header>
<div class="ad">Buy this.</div>{article}<aside>More to read</aside><form><label>Mail</label><input></form>
<section id="comments"><p>First reader's comment, which is long enough to look like text of the article itself.</p></section>
<footer>&copy; Somebody</footer></body></html>"""
ARTICLE = """<h1>A  head&shy;line</h1><p><b>First &amp; best.<br><p>Second
 paragraph with <a href="x?a=1&b=2">a link</a>,&nbsp;a < b and more.</p><div class="ad"><p>Advert</p></div><p>Ok.</p>"""
TEXT = "A head\u00adline\nFirst & best.\nSecond paragraph with a link, a < b and more.\nOk."


@pytest.mark.parametrize("page,text", [
    (PAGE.format(article=f"<article>{ARTICLE}</article>"), TEXT),
    (PAGE.format(article=f"<main>{ARTICLE}</main>"), TEXT),
    (PAGE.format(article=f'<div class="post has-sidebar">{ARTICLE}</div>'), TEXT),
    (PAGE.format(article="<article><h1>Short.</h1></article>"), "Short."),
    (PAGE.format(article=""), ""),
    ("", ""), ("plain text", "plain text"), ("<p>cut off <a hre", "cut off"), ("<script>never closed", ""),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


PARAGRAPH = "A sentence of the text, with several clauses, which is long enough for a paragraph of an article."


@pytest.mark.parametrize("page,text", [
    (f"<article><h2>Teaser</h2></article><nav></nav><nav></nav><div><p>{PARAGRAPH}</p><p>Ok.</p></div>", f"{PARAGRAPH}\nOk."),
    (f"<main>{'<div>Link</div>' * 30}<nav></nav><nav></nav><p>{PARAGRAPH}</p><p>Ok.</p></main>", f"{PARAGRAPH}\nOk."),
    (f"<div>Site</div><article><p>{PARAGRAPH}</p><nav></nav><nav></nav><p>Ok.</p></article><div>Imprint</div>", f"{PARAGRAPH}\nOk."),
    (f"<article></article><p>{PARAGRAPH}</p>", PARAGRAPH),
])
def test_marked_elements_only_hint_at_the_article(page, text):
    assert html_text.main_text(page) == text


def test_main_text_of_odd_rows(spark, odd_texts):
    rows = odd_texts.select(html_text.extract_main_text(F.col("text")).alias("t")).collect()
    assert len(rows) == odd_texts.count() and all(r["t"] is not None for r in rows)


@pytest.mark.parametrize("url,expected", [
    ("http://A.Example.com/En/x?q#f", ("a.example.com", "/En/x", "com/", "allow")),
    ("http://m.example.com/en/x", ("m.example.com", "/en/x", "example.com/en/", "block")),
    ("https://www.example.com/en/", ("www.example.com", "/en/", "www.example.com/en/", "allow")),
    ("http://a.net/fr/", ("a.net", "/fr/", "net/fr/", "block")), ("http://a.net/frx", ("a.net", "/frx", None, "allow")),
    ("http://example.com", ("example.com", "", None, "allow")), ("http://net?a://b/c", ("net", "", None, "allow")),
    ("a.com/x", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow")),
    ("http://free-porn.org/", ("free-porn.org", "/", None, "block")), ("http://pornic.org/", ("pornic.org", "/", None, "allow")),
    ("http://a.org/casino", ("a.org", "/casino", None, "allow")), ("http://a.org/casino?casino", ("a.org", "/casino", None, "allow")),
    ("http://a.org/casino/POKER", ("a.org", "/casino/POKER", None, "block")), ("http://xn.com/porn", ("xn.com", "/porn", "com/", "allow")),
])
def test_url_verdicts(spark, url, expected):
    df = spark.createDataFrame([(url,)], "url string").select(url_filter.judge_urls(F.col("url"), SITE_RULES).alias("v"))
    found = df.select("v.*").first()
    assert (found["host"], found["path"], found["rule"], found["verdict"]) == expected


@pytest.mark.parametrize("address", [  # made up for this test
    "free-bets.org", "m.casino-win.net", "adult-x.net", "cheap-pills.org", "spam-farm.org", "ads-track.org", "winbets.casino.org",
    "onlinecasino.org", "sex-chat.net", "live.poker.org", "a.org/buy_viagra", "instant-loans.net", "pornstars.net", "a.org/nudes/webcams",
    "replica-watches.net", "lucky-slots.net", "a.org/sportsbook/roulette", "a.org/free%20bets", "a.org/casino%2Fbonus",
])
def test_spam_sites_are_blocked(address):
    n_strict, n_soft = url_filter.count_terms(f"http://{address}/")
    assert n_strict or n_soft >= 2


@pytest.mark.parametrize("address", [  # made up for this test
    "bank.org/loans/car-loan", "free-courses.org/adult-education", "farm-track.org/win", "ski.org/live/webcam", "x.org/free/online",
    "clinic.org/sex-education", "a.org/best-bet-for-dinner", "essex.org/cheap-flights", "farmlink.org/farm-link", "a.org/casinos/casino", "alphabets.org/free",
    "a.org/how-to-stop-spam-bots", "a.org/privacy/ad-tracking", "a.org/sex-education/adults", "a.org/pills/steroids", "a.org/ford-escort/loans",
])
def test_ordinary_sites_are_not_blocked(address):
    n_strict, n_soft = url_filter.count_terms(f"http://{address}/")
    assert not n_strict and n_soft < 2
