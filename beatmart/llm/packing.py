"""Pack tokenized documents into fixed-length sequences using best-two-fit bin packing.

The method is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991): fill
a sequence with the longest pieces that fit, then swap its shortest piece for two that fit better.
"""

import os
import string
import struct
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import batched, chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from beatmart.llm.texts import find_word_indices, iter_text_slices, text_or_empty
from beatmart.session import broadcast_with_code, ship_module_by_value

ship_module_by_value(__name__)

SEQUENCE_LENGTH = 2048
# How much a task buffers before packing: tens of thousands of lengths, or thousands of full pieces.
POOL_BYTES = 32 << 20
POOL_PIECES = 100_000

_ID_BYTES = 4
_REMEMBERED_WORD_BYTES = 4 << 20
_REMEMBERED_PART_BYTES = 28 << 20
_ENCODE_BATCH_BYTES = 3 << 20
_STEM_BATCH_SIZE = 100
_SEQUENCE_BATCH_SIZE = 500
_WHITESPACE_PROBE_TEXT = "It's  a\tsample,\n\nsplit 12 ways. "
# Unlike some other letters, Latin-1 letters remain single characters when composed or lowercased.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_STEM_AND_PUNCTUATION_PATTERN = rf"^(?P<stem>[{_LETTERS}]+)(?P<marks>[[:punct:]]*)$"


class _TokenCache:
    """Cache of token ids by word, limited to ``max_bytes``."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.string()), pa.array([], pa.binary())

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, calling ``encode`` only on distinct cache misses."""
        words, (cached_words, cached_ids) = words.dictionary_encode(), self._known
        indices = find_word_indices(words.dictionary, cached_words)
        misses = words.dictionary.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(misses))
        ids = pa.concat_arrays([cached_ids, encode(misses)])
        # Frequent words appear early, so skipping inserts once the cache is full costs little.
        if cached_words.nbytes + misses.nbytes + ids.nbytes <= self._max_bytes:
            self._known = pa.concat_arrays([cached_words, misses]), ids
        return ids.take(indices).take(words.indices)


class _Encoder:
    """Encode texts to token ids as bytes, caching by word if whitespace is only a delimiter.

    If the tokenizer is also case-insensitive and splits before punctuation, ``Word``, ``word,``
    and ``word.`` share the token ids of one *stem*: their lowercased letters.

    The encoder is broadcast, so each worker process reuses its cache across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = _TokenCache(_REMEMBERED_WORD_BYTES)
        self._parts = _TokenCache(_REMEMBERED_PART_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> bool:
        text_ids, *word_ids = self._encode(
            pa.array([_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()])
        ).tolist()
        return text_ids == b"".join(word_ids)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of tokens with the model's end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    @cached_property
    def _by_stem(self) -> bool:
        pairs = zip(_LETTERS, cycle(string.punctuation))
        sample = pa.array(
            [letter * 2 + punct * n for letter, punct in pairs for n in range(3)]
        )
        return self._ends_word.any() and self._encode_by_stem(sample).equals(
            self._encode(sample)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids = []
        for batch in iter_text_slices(texts.cast(pa.binary()).tolist()):
            decoded = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids += (
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            )
        return pa.array(ids, pa.binary())

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems as concatenated text, which is much faster, and split at word boundaries."""
        texts = [" ".join(batch) for batch in batched(stems.tolist(), _STEM_BATCH_SIZE)]
        ids = b"".join(self._encode(pa.array(texts, pa.string())).tolist())
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1
        if len(word_ends) != len(stems):
            return self._encode(stems)
        offsets = pa.py_buffer(np.append(0, word_ends * _ID_BYTES).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(stems), [None, offsets, pa.py_buffer(ids)]
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        is_stem = np.asarray(pc.match_substring_regex(parts, f"^[{_LETTERS}]+$"))
        stem_indices = np.flatnonzero(is_stem)
        other_indices = np.flatnonzero(~is_stem)
        ids = self._encode_stems(parts.take(stem_indices)), self._encode(
            parts.take(other_indices)
        )
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([stem_indices, other_indices]))
        )

    def _encode_by_stem(self, words: pa.Array) -> pa.Array:
        """Encode stems and trailing punctuation separately; encode non-matching words unsplit."""
        stems, punctuation = pc.extract_regex(
            words, _STEM_AND_PUNCTUATION_PATTERN
        ).flatten()
        parts = pa.concat_arrays(
            [pc.utf8_lower(stems).fill_null(""), pc.coalesce(punctuation, words)]
        )
        ids = self._parts.ids_of(parts, self._encode_parts)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encode(texts).tolist()
        word_lists = pc.ascii_split_whitespace(texts)
        if self._by_stem:
            ids_per_word = self._words.ids_of(
                word_lists.flatten(), self._encode_by_stem
            )
        else:
            ids_per_word = self._parts.ids_of(word_lists.flatten(), self._encode)
        ids_per_text = pa.ListArray.from_arrays(word_lists.offsets, ids_per_word)
        return pc.binary_join(ids_per_text, b"").tolist()


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``text`` in full, append ``eos_id``, and split it every ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only ``doc_id`` and ``text`` are read. A null or empty text
    yields just the EOS token. Each row is split independently, even if its id is null or
    duplicated. Special-token strings in the input are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_with_code(documents.sparkSession, _Encoder(tokenizer_json))
    eos_bytes = struct.pack("<I", eos_id)
    piece_bytes = max_length * _ID_BYTES

    @arrow_udf("array<binary>")
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(
                (text.as_py() for text in batch), _ENCODE_BATCH_BYTES, len(batch)
            ):
                encoded = encoder.value(pa.array(texts, pa.binary()).view(pa.string()))
                with_eos = (ids + eos_bytes for ids in encoded)
                pieces = [
                    [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                    for ids in with_eos
                ]
                yield pa.array(pieces, pa.list_(pa.binary()))
                pa.default_memory_pool().release_unused()

    pieces = posexplode_outer(tokenize_and_split(text_or_empty().cast("binary"))).alias(
        "piece", "ids"
    )
    return documents.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        floor(octet_length("ids") / _ID_BYTES).alias("length"),
        "ids",
    )


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._pieces = defaultdict(list)
        for piece in reversed(range(len(lengths))):
            self._pieces[lengths[piece]].append(piece)
        self.lengths = sorted(self._pieces)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._pieces[length].pop()

    def put_back(self, length: int, piece: int) -> None:
        if not self._pieces[length]:
            insort(self.lengths, length)
        self._pieces[length].append(piece)

    def best_pair(self, lower_bound: int, capacity: int) -> tuple[int, int] | None:
        """Return the two piece lengths with the largest sum in ``(lower_bound, capacity]``, if any."""
        lengths, best = self.lengths, None
        # Search from the middle outwards to save short pieces for gaps that only they can fill.
        for low in reversed(range(bisect_right(lengths, capacity // 2))):
            high = bisect_right(lengths, capacity - lengths[low]) - 1
            total = lengths[low] + lengths[high]
            if total > lower_bound and (
                low < high or len(self._pieces[lengths[low]]) > 1
            ):
                lower_bound = total
                best = (lengths[high], lengths[low])
            if lower_bound >= min(capacity, lengths[low] + lengths[-1]):
                break
        return best


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of ``lengths`` into sequences of total length at most ``capacity``."""
    pending, sequences = _PendingPieces(lengths), []
    if (
        pending.lengths
        and not 0 <= pending.lengths[0] <= pending.lengths[-1] <= capacity
    ):
        raise ValueError(f"A piece's length must be from 0 to {capacity}")
    while pending.lengths:
        sequence, remaining = [], capacity
        while num_fitting := bisect_right(pending.lengths, remaining):
            sequence.append(pending.take(pending.lengths[num_fitting - 1]))
            remaining -= lengths[sequence[-1]]
        shortest = lengths[sequence[-1]]
        # Skip the swap for a piece that fits with no other: it needs its own sequence anyway.
        if (
            remaining
            and len(sequence) > 1
            and (pair := pending.best_pair(shortest, remaining + shortest))
        ):
            pending.put_back(shortest, sequence.pop())
            sequence += map(pending.take, pair)
        sequences.append(sequence)
    return sequences


def _emit_packed_batches(
    pool: pa.Table, sequences: list[list[int]], first_id: int
) -> Iterator[pa.RecordBatch]:
    pool = pool.combine_chunks()
    for batch in batched(sequences, _SEQUENCE_BATCH_SIZE):
        sizes = np.array([len(sequence) for sequence in batch])
        rows = pool.take(np.fromiter(chain.from_iterable(batch), np.int64))
        lengths = rows["length"].to_numpy().astype(np.int64)
        batch_offsets = np.cumsum(lengths) - lengths
        offsets = batch_offsets - batch_offsets[np.cumsum(sizes) - sizes].repeat(sizes)
        rows = rows.append_column(
            "sequence_id", [first_id + np.arange(len(batch)).repeat(sizes)]
        )
        yield from rows.append_column("offset", [offsets]).to_batches()
        first_id += len(batch)
    pa.default_memory_pool().release_unused()


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: int, pool_pieces: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    buffered = []
    for batch in batches:
        buffered.append(batch)
        pool = pa.Table.from_batches(buffered)
        if pool.num_rows >= pool_pieces or pool.nbytes >= POOL_BYTES:
            # The last sequence holds the leftover pieces, so repack it with the next pool.
            *sequences, leftover = best_two_fit(pool["length"].to_pylist(), capacity)
            yield from _emit_packed_batches(pool, sequences, next_id)
            next_id = next_id + len(sequences)
            buffered = pool.take(leftover).to_batches()
    if buffered:
        pool = pa.Table.from_batches(buffered)
        yield from _emit_packed_batches(
            pool, best_two_fit(pool["length"].to_pylist(), capacity), next_id
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous, zero-based ``offset`` within it.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` of at most ``capacity``; a null
    length counts as 0. Other columns, such as the token ids, are passed through, and existing
    ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are packed separately, and
    pieces of equal length are taken in hash order.

    A single shuffle spreads out pieces from the same source or duplicate cluster. Each task then
    packs bounded-size pools and emits each sequence's pieces consecutively. The order is
    deterministic, so a retried task produces the same sequences.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        "length", zeroifnull("length")
    )
    sort_key = xxhash64("doc_id", "piece", "length")
    shuffled = pieces.hint("rebalance", "doc_id", "piece", "length")
    schema = (
        StructType([*pieces.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return shuffled.sortWithinPartitions(sort_key, "doc_id", "piece").mapInArrow(
        lambda batches: _pack_partition(batches, capacity, pool_pieces), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate to one row per sequence with ``length``, ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
