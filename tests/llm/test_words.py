import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chandlery.llm.words import CHUNK_LENGTH, WORD_PATTERN, WordHasher
from tests.llm.corpora import LONG_TEXT

HASHER = WordHasher()
SURROGATES = range(0xD800, 0xE000)
ALL_CHARACTERS = " ".join(
    chr(n) for n in range(sys.maxunicode + 1) if n not in SURROGATES
)
HUGE_WORDS = f"a {'é' * 3 * CHUNK_LENGTH} " * 2


def assert_one_hash_per_word(text):
    hashes, starts, ends = (values.tolist() for values in HASHER.words_of(text))
    assert list(zip(starts, ends)) == [
        match.span() for match in WORD_PATTERN.finditer(text)
    ]
    words = WORD_PATTERN.findall(text)
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.text("ab_1é😀 .\n\x00") | st.text())
def test_word_hashes_are_consistent_and_do_not_collide(text):
    assert_one_hash_per_word(text)


@pytest.mark.parametrize("text", [ALL_CHARACTERS, LONG_TEXT, HUGE_WORDS], ids=len)
def test_hashes_texts_spanning_multiple_chunks(text):
    assert_one_hash_per_word(text)
