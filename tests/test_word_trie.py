"""Tests that batch tokenization produces the same tokens as tokenizing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.operators import segmentation, word_trie
from foldsmith.operators.word_trie import WordTrie

CHARACTERS = "aZ9@{ é灭火😀\0"


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.dictionaries(
        st.text(CHARACTERS, min_size=1, max_size=3),
        st.sampled_from(["n", "v", None]),
        max_size=60,
    ),
    st.lists(st.text(CHARACTERS, max_size=40), max_size=6),
    st.booleans(),
)
def test_batch_tokenization_matches_per_text_tokenization(tags, texts, tagged):
    texts, word_lengths = [
        *texts,
        "".join(tags),
    ], segmentation._word_lengths_by_first_char(tags)
    _, arrow_type = segmentation._TAGGED_WORDS if tagged else segmentation._WORDS
    expected = pa.array(
        [segmentation._tokenize(text, tags, word_lengths, tagged) for text in texts],
        arrow_type,
    )
    assert WordTrie.of(tags).tokens(pa.array(texts), tagged).equals(expected)


def test_overlapping_words_match_left_to_right_for_any_text_length(monkeypatch):
    monkeypatch.setattr(word_trie, "_POINTS_PER_CUT", 4)
    actual = WordTrie.of({"火火": "n"}).tokens(
        pa.array(["火" * 1_001, "", "火", "火火火"]), False
    )
    assert actual.to_pylist() == [["火火"] * 500 + ["火"], [], ["火"], ["火火", "火"]]
