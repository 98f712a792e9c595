import re

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.batches import slice_by_bytes
from stopline.llm.words import Words, tokenize_alphanumeric, tokenize_whitespace

TEXTS = st.lists(
    st.text("ab É.\t\n\x0b\x00\xa0’7", max_size=30), min_size=1, max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [
        words.data[start:][:size].tobytes().decode()
        for start, size in zip(words.starts, words.lengths)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_tokenizers_match_regex_reference(texts):
    sliced = pa.array(["ignored", *texts])[1:]
    assert to_word_lists(tokenize_whitespace(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert to_word_lists(tokenize_alphanumeric(sliced)) == [
        regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts
    ]


@given(st.lists(st.text("a\x00", min_size=1, max_size=26), min_size=1, max_size=40))
def test_keys_are_equal_iff_words_are_equal(words):
    keys = tokenize_whitespace(pa.array([" ".join(words)])).keys().tolist()
    assert len(set(zip(words, keys))) == len(set(words)) == len(set(keys))


def test_slice_by_bytes_covers_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 5000, "", "b", "c" * 900, "d"])
    assert [len(texts[row_slice]) for row_slice in slice_by_bytes(texts, 1000)] == [
        1,
        3,
        1,
    ]
