"""Makes the library importable in Spark's Python workers, wherever pytest was started."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")]))

#: Texts made up for these tests: nulls, blanks, odd white space, several alphabets, very long and repetitive ones.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One two", "a\tb\vc\fd\re  f", "the cat sat on the mat " * 40, "x" * 5000, "word " * 20000,
    "Ünïcode ΣΊΣΥΦΟΣ İstanbul ﬁne e\u0301 日本語 テキスト 👩‍👩‍👧 \u00a0nbsp\u2003em", "it's we'll I'D don't '' 'S 123 4,567.89 ...!?",
    "line\nline\n\nline\nother line", "tab\tand \n mixed   spaces \u001c here", "<|endoftext|> a <|startoftext|>b<|endoftext|>",
    "$$$ ### &&& | < >", "\u0000\u0001 control",
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(1, ""), (1, ""), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def corpus(spark):
    """Real-looking documents from the smallest table."""
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
