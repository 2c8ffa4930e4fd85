"""Round-trip tests for text deobfuscation. The words and their obfuscated forms are synthetic."""

import random

import pytest

from leanrows.llm.deobfuscation import Deobfuscator
from leanrows.sources.literals import literal_table
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text

CYRILLIC_O = "\N{CYRILLIC SMALL LETTER O}"


@pytest.fixture(scope="module")
def model(spark) -> Deobfuscator:
    rng = random.Random(5)
    rows = [
        (
            n,
            f"{generate_text(rng, 30)} blorgit {generate_text(rng, 30)} zimbsock gruf gruf gruf gruff muffin",
        )
        for n in range(200)
    ]
    return Deobfuscator.fit(literal_table(spark, rows, DOCUMENT_SCHEMA))


@pytest.mark.parametrize(
    "disguise",
    [
        pytest.param("b/l/o/r/g/i/t", id="slashes"),
        pytest.param("b. l. o. r. g. i. t", id="two spacers at a time"),
        pytest.param("b  l  o  r  g  i  t", id="double spaces"),
        pytest.param("b*l_o.r g-i~t", id="changing spacers"),
        pytest.param("blor.git", id="one dot"),
        pytest.param("bl-0r_git", id="marks and a look-alike"),
        pytest.param("bl*rgit", id="masked vowel"),
        pytest.param("b l o o o r g i t t", id="spaced and drawn out"),
        pytest.param("blo0o0rg9gi+7t", id="drawn out with look-alikes"),
        pytest.param("\N{ZERO WIDTH SPACE}".join("blorgit"), id="invisible spacers"),
        pytest.param(
            f"bl{CYRILLIC_O}rg\N{GREEK SMALL LETTER IOTA}t", id="other scripts"
        ),
        pytest.param(
            "".join(chr(ord(letter) + 0xFEE0) for letter in "Blorgit"),
            id="wide letters",
        ),
    ],
)
def test_restores_obfuscated_word(model, disguise):
    assert model.restore(f"thing {disguise}, shed") == "thing blorgit, shed"


def test_treats_wider_gap_as_word_boundary(model):
    assert model.restore("b l o r g i t   z i m b s o c k") == "blorgit   zimbsock"


def test_preserves_valid_double_letter_when_shorter_word_is_more_frequent(model):
    assert model.restore("9ruff") == model.restore("g.r.u.f.f") == "gruff"


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        "blorgit-zimbsock",
        "shed. thing, 3.14 and 1,000",
        "сорока и ворона",
        "καλημέρα",
        "... --- ***",
    ],
)
def test_leaves_plain_text_unchanged(model, text):
    assert model.restore(text) == text


def test_decodes_long_span_without_truncation(model):
    assert model.restore("-".join(["bl0rgit"] * 5_000)) == "-".join(["blorgit"] * 5_000)
