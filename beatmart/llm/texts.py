"""Size-bounded text batching for NumPy, and vectorized word hashing."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from beatmart.session import ship_module_by_value

ship_module_by_value(__name__)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Arrays built from a batch of this size fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_SLICE_TEXTS = 512
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def iter_text_slices(
    texts: Iterable[bytes], max_bytes: int = _SLICE_BYTES, max_texts: int = _SLICE_TEXTS
) -> Iterator[list[bytes]]:
    """Yield batches of whole texts in order; only the last text can overflow ``max_bytes``."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= max_bytes or len(batch) == max_texts:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def with_text_fields(
    documents: DataFrame,
    batch_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``batch_fn`` for each batch of UTF-8 texts.

    Only the text column is serialized to Python. Existing columns with the same names are
    replaced, and all others are preserved.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    @arrow_udf(fields)
    def compute_fields(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(batch_fn(batch), pa.schema(arrow_fields)).to_struct_array()
            for batch in iter_text_slices(text.as_py() for text in texts)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    result = compute_fields(text_or_empty().cast("binary"))
    return documents.withColumns({name: result[name] for name in fields.names})


def find_word_indices(
    words: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing.

    ``words`` must be distinct. The hash table is built only on ``words``, the smaller side.
    """
    matches = pc.index_in(vocabulary, words).fill_null(len(words)).to_numpy()
    indices = np.full(len(words) + 1, -1)
    indices[matches] = np.arange(len(matches))
    return indices[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def count_terms(
    text_indices: np.ndarray, terms: np.ndarray, n_texts: int, n_terms: int
) -> np.ndarray:
    """Build a document-term count matrix of shape ``(n_texts, n_terms)``."""
    flat_indices = text_indices * n_terms + terms.astype(np.int64)
    return np.bincount(flat_indices, minlength=n_texts * n_terms).reshape(
        n_texts, n_terms
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    For each word, ``starts`` and ``ends`` hold its byte offsets in ``data``, ``owners`` the index
    of its text, and ``hashes`` its 64-bit hash. ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b"\n".join([b"", *texts, b" " * 8]), np.uint8)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        text_offsets = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(text_offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._firsts = text_offsets[:-1][self.counts > 0]
        self._remaining = np.repeat(text_offsets[1:], self.counts) - np.arange(
            len(self.starts)
        )
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each 8-byte chunk with its distance from the word's end, and sum per word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - offsets).view(np.uint64)
            return mix64(
                (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * _GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        first_indices = np.cumsum(extra_chunks) - extra_chunks
        offsets = np.repeat(self.starts[long_words] - 8 * first_indices, extra_chunks)
        offsets += 8 * np.arange(1, len(offsets) + 1)
        hashes[long_words] += np.add.reduceat(
            hash_chunks(offsets, self.ends[long_words].repeat(extra_chunks)),
            first_indices,
        )
        return hashes

    def windows(
        self, size: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of every ``size``-word n-gram within each text.

        With ``short_texts``, a non-empty text of fewer than ``size`` words yields one n-gram.
        """
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        hashes = self.hashes.copy()
        for offset in range(1, size):
            hashes *= _GOLDEN_GAMMA
            hashes += padded[offset : offset + len(hashes)] * (self._remaining > offset)
        is_start = self._remaining >= size
        is_start[self._firsts] |= short_texts
        return np.flatnonzero(is_start), mix64(hashes[is_start])

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words in a ``size``-word n-gram that repeats within its text."""
        start_indices, hashes = self.windows(size)
        keys = hashes + self.owners[start_indices].view(np.uint64) * _GOLDEN_GAMMA
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = start_indices[
            np.concatenate([order[duplicates], order[duplicates + 1]])
        ]
        covered = np.zeros(len(self.hashes), bool)
        for offset in range(size):
            covered[repeated_starts + offset] = True
        return covered
