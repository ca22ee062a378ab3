import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlake.llm.words import (
    ALPHANUMERIC_TABLE,
    CASE_PRESERVING_TABLE,
    Words,
    chunk_by_bytes,
    merge_spans,
)
from tests.llm.corpora import alphanumeric_words_of, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9é😀 \t\n\r.\x00\xa0", max_size=12), max_size=5))
def test_word_splitting_matches_regex_reference(texts):
    encoded = [text.encode() for text in texts]
    for translation_table, split in (
        (CASE_PRESERVING_TABLE, words_of),
        (ALPHANUMERIC_TABLE, alphanumeric_words_of),
    ):
        words = Words(encoded, translation_table)
        word_ids, vocabulary = words.numbered()
        assert vocabulary.take(word_ids).to_pylist() == [
            word for t in texts for word in split(t)
        ]
        for i, text in enumerate(encoded):
            actual = [
                text[a:b].translate(translation_table).decode()
                for a, b in words.byte_ranges(i)
            ]
            assert actual == split(text.decode())


def test_chunks_cover_all_texts_and_oversized_text_gets_its_own_chunk():
    texts = pa.array(["ab", None, "cd", "much too long", "", "e"])
    assert list(chunk_by_bytes(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans([(7, 9), (0, 3), (1, 2), (3, 5)]) == [[0, 5], [7, 9]]
