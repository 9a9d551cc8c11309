"""Long blanks, rare characters and short lines beside adverts. All texts and pages are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from contentscope.llm.bpe import TextCodec
from contentscope.llm.html_text import main_text
from contentscope.llm.packing import LONG_GAP, byte_level_encoder
from tokenizers import Tokenizer


def vocabulary(name: str) -> tuple[str, Tokenizer]:
    text = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return text, tokenizer


@pytest.mark.parametrize("text", [
    " " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "a " + "\t" * LONG_GAP + " b" + "\n" * LONG_GAP, " \n" * LONG_GAP + "x",
    "a" + " " * LONG_GAP + "<|endoftext|>" + " " * LONG_GAP + "b", "a" + "　" * LONG_GAP + "'s", "x" * 200_000])
def test_long_runs_are_encoded_as_the_library_does(text):
    spec, tokenizer = vocabulary("byte_bpe_50k.json")
    assert byte_level_encoder(spec)(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_character_is_encoded_as_the_library_does():
    spec, tokenizer = vocabulary("word_bpe_49k.json")
    codec = TextCodec(spec)
    texts = [f"a{chr(c)}a" for c in [*range(1, 0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, expected) if codec.encode(t).tolist() != e.ids] == []


PARAGRAPH = "A sentence of the article that goes on for a while, so that it counts as a paragraph. " * 2


def test_short_lines_beside_adverts_stay():
    page = ("<body><nav><a>Home</a></nav><h1>Title</h1><p>Short intro.</p><div class='ad'>Buy</div><aside>More</aside>"
            f"<p>{PARAGRAPH}</p><div class='ad-slot'>Buy</div><aside>More</aside><p>The end.</p><footer>About</footer><div>2025</div>")
    assert main_text(page).split("\n") == ["Title", "Short intro.", PARAGRAPH.strip(), "The end."]


def test_only_names_of_furniture_are_dropped():
    page = ("<ul class='related-work'><li>One</li></ul><section class='notice-period'>Two</section><p>" + PARAGRAPH +
            "</p><ul class='related-posts'><li>Three</li></ul><div class='cookie-notice'>Four</div><div id='sidebar-x1'>Five</div>")
    assert main_text(page).split("\n") == ["One", "Two", PARAGRAPH.strip()]
