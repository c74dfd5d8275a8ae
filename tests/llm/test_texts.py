from hypothesis import given
from hypothesis import strategies as st

from beatmart.llm.texts import Words, iter_text_slices

PARTS = st.sampled_from(
    [b"a", b"\0", b"abcdefgh", b"\xff", b"\x1c", b" ", b"\n", b"\x0b"]
)
TEXTS = st.lists(st.lists(PARTS, max_size=30).map(b"".join), min_size=1, max_size=5)


@given(TEXTS, st.integers(1, 5))
def test_window_hashes_match_iff_words_match(texts, size):
    windows = [
        (text_index, tuple(words[i : i + size]))
        for text_index, words in enumerate(text.split() for text in texts)
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    ]
    words = Words(texts)
    starts, hashes = words.windows(size, short_texts=True)
    assert list(words.owners[starts]) == [text_index for text_index, _ in windows]
    ngrams = [window for _, window in windows]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_slices_are_bounded_and_do_not_split_texts():
    texts = [b"ab", b"cdefgh", b"", b"", b"", b"i"]
    assert list(iter_text_slices(texts, max_bytes=4, max_texts=3)) == [
        texts[:2],
        texts[2:5],
        texts[5:],
    ]
