"""Test word splitting and hashing on Arrow buffers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.texts import Words, chunk_slices

TEXTS = st.lists(
    st.text("aAbé世\U0001f600\x00\x1f\xa0 \t\n\x0b\r", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_whitespace_split(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [text.encode().split() for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [word.decode() for word in all_words]
    assert words.joined()[0] == b"".join(word.lower() + b" " for word in all_words)

    hash_pairs = set(zip(words.hashes().tolist(), (word.lower() for word in all_words)))
    assert (
        len(hash_pairs)
        == len(dict(hash_pairs))
        == len({word.lower() for word in all_words})
    )

    source_texts = [
        text for text, text_words in zip(texts, expected) for _ in text_words
    ]
    bounds = map(words.code_points_before, (words.starts, words.ends))
    assert [
        text[start:end].encode() for text, start, end in zip(source_texts, *bounds)
    ] == all_words


def test_chunk_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["abc", None, "a" * 50, "", "abcd", "abcd", "abcd"])
    assert chunk_slices(texts, 10) == [slice(0, 3), slice(3, 6), slice(6, 7)]
