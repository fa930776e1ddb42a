"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.trigrams import TrigramIndex, build_trigram_query

HEX = "0123456789abcdef" * 2
SAMPLE_SECRETS = {
    "assign": "😀 PassWord' : 'hunter22'",
    "access": "id AKIA" + "X" * 16,
    "hex": f"é{HEX}",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "slack_token": "xoxb-" + "Z" * 12,
    "google_key": "AIza" + "Z" * 35,
    "stripe_key": "sk_live_" + "Z" * 16,
    "web_token": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZ",
    "bearer": "Authorization: Bearer " + "Z" * 16,
    "url_password": "ftp://someone:made-up@example.org",
}
BORDERLINE = [
    f'token = "{HEX}" and API_KEY:AKIA{"7" * 20} apikey=abcde',
    "token=token :abcdef",
    "AKIA" + "X" * 15 + " " + HEX[:23],
    "ſecret=abcdef to\u212aen=abcdef secret\t=abcdef",
    "tok",
    "en=abcdef",
]


def candidates(pattern: str, texts: list[str]) -> list[int]:
    query = build_trigram_query(re.compile(pattern, re.ASCII))
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .candidates(query)
        .tolist()
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("abcd", [0, 3]),
        ("abc.*xyz", [3]),
        ("bcd|xyz", [0, 2, 3]),
        ("ab?cd", [0, 3]),
        ("abcd|x", [0, 1, 2, 3]),
    ],
)
def test_posting_list_intersection_and_union(pattern, expected):
    assert candidates(pattern, ["ABCD", "abc", "dxyz", "abcd xyz"]) == expected


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "aBé", "bab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:Ab)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{0,2}}"]),
        inner,
        inner,
    ),
    max_leaves=7,
)


@settings(max_examples=300)
@given(PATTERNS, st.lists(st.text("abBé ", max_size=12), max_size=30))
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))
