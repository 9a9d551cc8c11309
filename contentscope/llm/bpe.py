"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

An Aho-Corasick automaton finds every vocabulary token inside a word in one
pass. The encoder takes the longest token at each place, checks it against the
token before it in a pair-compatibility table, and steps back where no token
fits. Two neighbours are compatible if merging their joined text gives these two
again; a sequence of compatible neighbours is the one that merging would give.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

#: Bytes, roughly, of words and pairs of tokens that a task remembers; further ones are worked out each time.
REMEMBERED_BYTES = 128 << 20
#: What an entry takes besides its text.
ENTRY_BYTES = 200

#: Texts are rendered in runs of about so many tokens.
RENDERED_TOKENS = 1 << 16

#: Stands for the end of a word; no byte is written like this.
_END = "\0"


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as itself, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordEncoder:
    """Token ids of single words under a list of merges."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = "") -> None:
        def plain(token: str) -> str:
            return token[:-len(word_end)] + _END if word_end and token != word_end and token.endswith(word_end) else token

        self._end = _END if word_end else ""
        self._ids = {plain(token): i for token, i in vocabulary.items()}
        self._ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(merges)}
        self._tokens = ahocorasick.Automaton()
        for token in self._ids:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._room = REMEMBERED_BYTES

    def remember(self, entries: dict, key: object, value: object, size: int) -> None:
        """Adds an entry whose texts have ``size`` bytes, as long as all entries together have room."""
        if self._room > 0:
            self._room -= size + ENTRY_BYTES
            entries[key] = value

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by repeated merging, lowest rank first."""
        parts = list(text)
        if self._end and text.endswith(_END) and len(parts) > 1:
            parts[-2:] = ["".join(parts[-2:])]
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, len(self._ranks)) for pair in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, token: str) -> bool:
        pair = before, token
        fits = self._compatible.get(pair)
        if fits is None:
            fits = self.merge(before + token) == ([before, token] if before else [token])
            self.remember(self._compatible, pair, fits, 0)  # the texts are the vocabulary's
        return fits

    def encode(self, word: str) -> list[int]:
        """The ids of a word that is written in the vocabulary's byte characters."""
        if not word:
            return []
        text = word + self._end
        if text in self._ids and self._fits("", text):
            return [self._ids[text]]
        size = len(text)
        starting: list[list[str]] = [[] for _ in range(size)]
        for last, token in self._tokens.iter(text):
            starting[last + 1 - len(token)].append(token)  # the longest comes last
        compatible = self._compatible.get
        tokens, places = [""], [0]
        no_boundary = set()
        at = 0
        left = starting[0]
        while at < size:
            before = tokens[-1]
            while left:
                token = left.pop()
                end = at + len(token)
                fits = compatible((before, token))
                if end not in no_boundary and (self._fits(before, token) if fits is None else fits):
                    tokens.append(token)
                    places.append(at)
                    at = end
                    left = starting[at] if at < size else left
                    break
            else:
                if len(tokens) == 1:
                    raise ValueError(f"the vocabulary can't write {word!r}")
                no_boundary.add(at)
                tokens.pop()
                at = places.pop()
                left = starting[at]
        return [self._ids[token] for token in tokens[1:]]


#: All characters up to the last plane that has letters.
_EVERY_CHARACTER = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))


def _ranges(characters: Iterable[str]) -> str:
    """The inside of a bracket expression; thousands of single characters there would be tried one by one."""
    codes = np.array(sorted(map(ord, characters)))
    gaps = np.flatnonzero(np.diff(codes) > 1)
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(codes[[0, *(gaps + 1)]], codes[[*gaps, -1]]))


def library_class(name: str) -> list[str]:
    """All characters that a class like ``\\p{L}`` has in the ``tokenizers`` library, in runs without gaps.

    Its Unicode version may differ from Python's, and so may the newest letters.
    """
    found = pre_tokenizers.Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str(_EVERY_CHARACTER)
    return [run for run, _ in found]


class OffsetTable:
    """Strings back to back with the offset of each, to write out many ids at once."""

    def __init__(self, strings: list[str]) -> None:
        encoded = [s.encode() for s in strings]
        self._text = np.frombuffer(b"".join(encoded), np.uint8)
        self._offsets = np.concatenate(([0], np.cumsum([len(s) for s in encoded], dtype=np.int64)))

    def render(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """For each run of ``counts`` ids, their strings joined, without the last character."""
        start = self._offsets[ids]
        lengths = self._offsets[ids + 1] - start
        ends = np.concatenate(([0], np.cumsum(lengths)))
        text = self._text[np.arange(ends[-1]) + np.repeat(start - ends[:-1], lengths)].tobytes()
        bounds = ends[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [text[a:max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:])]


class TextCodec:
    """Encodes and decodes whole texts like a ``tokenizers`` file with a word-end BPE model.

    Such a file composes characters (NFC), lower-cases each, drops white space
    and splits words by a pattern. Added tokens are found in the text as it is.
    """

    def __init__(self, file_text: str) -> None:
        spec = json.loads(file_text)
        model = spec["model"]
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._encoder = WordEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        pattern = splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self._pattern = regex.compile(pattern)
        newer, lower = set(), normalizers.Lowercase().normalize_str
        for name in (r"\p{L}", r"\p{N}"):  # they stand in brackets
            members = library_class(name)
            every = "".join(members)
            newer |= set(every) ^ set(regex.findall(name, _EVERY_CHARACTER))
            newer |= {c for c in every if unicodedata.category(c) == "Cn"}  # Python doesn't know their small letters
            pattern = pattern.replace(name, "".join(f"{run[0]}-{run[-1]}" for run in members))
        self._lower_newer = {ord(c): lower(c) for c in newer}
        self._newer = re.compile(f"[{_ranges(newer)}]") if newer else None
        self._exact_pattern = regex.compile(pattern)  # takes ten times as long
        self._added = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in spec["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") if self._added else None
        self._characters = {b: c for b, c in _byte_characters().items()}
        self._words: dict[str, bytes] = {}
        tokens = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        known = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        self._token_text = OffsetTable([f"{t} " for t in known])
        self._numbers = OffsetTable([f"{i} " for i in range(len(known))])

    def _encode_word(self, word: str) -> bytes:
        ids = self._encoder.encode(word.encode().decode("latin-1").translate(self._characters))
        found = np.array(ids, "<i4").tobytes()
        self._encoder.remember(self._words, word, found, len(word) + len(found))
        return found

    def _encode_plain(self, text: str) -> bytes:
        pattern = self._pattern
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # each character by itself
        if self._newer and not text.isascii() and self._newer.search(text):
            text, pattern = text.translate(self._lower_newer), self._exact_pattern
        remembered = self._words.get
        return b"".join(remembered(word) or self._encode_word(word) for word in pattern.findall(text))

    def encode(self, text: str) -> np.ndarray:
        parts = self._split.split(text) if self._split else [text]
        return np.frombuffer(b"".join(
            self._added[part] if i % 2 else self._encode_plain(part) for i, part in enumerate(parts)), "<i4")

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        return self._token_text.render(ids, counts)

    def write_numbers(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        return self._numbers.render(ids, counts)


@lru_cache(maxsize=2)
def codec_for(file_text: str) -> TextCodec:
    return TextCodec(file_text)


def encode_and_decode(spark: SparkSession, text: Column, file_text: str) -> Column:
    """A struct for each text: n_tokens, token_ids (numbers with a space between) and the decoded text.

    ``file_text`` is the text of a ``tokenizers`` file of the kind described at
    ``TextCodec``. Null and empty texts have no tokens and decode to "". Texts
    are independent rows and are encoded whole.
    """
    shared = spark.sparkContext.broadcast(file_text)

    def convert(texts: pa.Array) -> pa.Array:
        codec = codec_for(shared.value)
        n_tokens, numbers, decoded = [], [], []
        waiting: list[np.ndarray] = []

        def render() -> None:
            counts = np.array([len(w) for w in waiting], np.int64)
            ids = np.concatenate(waiting) if waiting else np.empty(0, np.int32)
            n_tokens.append(counts)
            numbers.extend(codec.write_numbers(ids, counts))
            decoded.extend(codec.decode(ids, counts))
            waiting.clear()

        held = 0
        for value in texts:
            waiting.append(codec.encode(value.as_py() or ""))
            held += len(waiting[-1])
            if held >= RENDERED_TOKENS:
                render()
                held = 0
        render()
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_tokens), pa.int64()), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())],
            names=["n_tokens", "token_ids", "decoded"])

    return F.arrow_udf(convert, "n_tokens long, token_ids string, decoded string")(text)
