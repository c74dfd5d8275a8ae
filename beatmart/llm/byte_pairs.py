"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions over literal lookup tables.

Each word is an array of bytes to which ``aggregate`` applies merges, lowest rank first. Each
distinct word is encoded once per batch of documents, and common words can be precomputed for all
batches. Python only dictionary-encodes the words; splitting, merging and decoding all run in the
JVM, and documents are never shuffled.
"""

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    get,
    inline_outer,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, IntegerType, ShortType, StructType

from beatmart.llm.texts import find_word_indices, text_or_empty
from beatmart.session import ship_module_by_value

ship_module_by_value(__name__)

# Standard pre-tokenization pattern for byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Approximate maximum number of words per batch of documents, to bound task memory.
WORDS_PER_BATCH = 2_000_000
# Pairwise merging is quadratic in word length; from this many bytes, a rank-order pass is faster.
LONG_WORD_THRESHOLD = 2048

# Number of documents sampled for common words, and size limits for the broadcast table.
COMMON_WORDS_SAMPLE_SIZE = 40_000
MAX_COMMON_WORDS = 1_000_000
_MAX_COMMON_BYTES = 24

# Spark map lookups are linear scans, so the rank map is sharded into this many small maps.
_NUM_SHARDS = 8191
# Two ids, or a rank and an id, are packed into one 64-bit integer.
_ID_BITS = 24
_NO_RANK = (1 << _ID_BITS) - 1
_COMMON_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def _pack_pair(high: Column, low: Column) -> Column:
    return shiftleft(high, _ID_BITS).bitwiseOR(low)


def _unpack_high(packed: Column) -> Column:
    return shiftright(packed, _ID_BITS)


def _unpack_low(packed: Column) -> Column:
    return packed.bitwiseAND(_NO_RANK)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and avoiding ``transform``'s result copy."""
    return aggregate(array(), value, lambda acc, _: acc, func)


def _literal(value: list, data_type: str) -> Column:
    """Build a large constant in one JVM call; the optimizer folds it into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _concat_pieces(ids: Column, pieces: list[bytes]) -> Column:
    """Concatenate the byte pieces for ``ids``. Joining them as strings copies each only once."""
    encoded = [base64.b64encode(piece).decode() for piece in pieces]
    lookup = _literal(encoded, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda rank: get(lookup, rank)), "").cast("binary")


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the pair of ids that merges into ``token`` by replaying lower-rank merges on its bytes.

    Those bytes go through the same merges within a text, so no other pair can produce this token.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    token_rank = ranks[token]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if min(merge_ranks) >= token_rank:
            raise ValueError(f"{token!r} cannot be made by merges of lower rank")
        i = merge_ranks.index(min(merge_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _merge_lowest_rank_pairs(ids: Column, rank_map: Column) -> Column:
    """Repeatedly apply the leftmost lowest-rank merge until none remain.

    Each state entry packs the rank of merging a token with the next (high bits) and the token's id
    (low bits). A merge takes the minimum entry and looks up two new ranks. Entry 0 is padding.
    """
    no_rank = lit(_NO_RANK).cast("long")

    def pack_entry(token: Column, next_token: Column) -> Column:
        pair = _pack_pair(token, next_token)
        return _pack_pair(coalesce(rank_map[pair % _NUM_SHARDS][pair], no_rank), token)

    def merge_at(entries: Column, i: Column) -> Column:
        prev_id = _unpack_low(entries[i - 1])
        merged_id = _unpack_high(entries[i])
        next_id = _unpack_low(get(entries, i + 2))
        updated = array(pack_entry(prev_id, merged_id), pack_entry(merged_id, next_id))
        head = F.slice(entries, 1, i - 1)
        tail = F.slice(entries, i + 3, _NO_RANK)
        return flatten(array(head, updated, tail))

    def apply_next_merge(entries: Column, _: Column) -> Column:
        # Inside a lambda, ``array_position`` exits by throwing an exception, which is very slow.
        ranked_indices = transform(
            entries, lambda entry, i: _pack_pair(_unpack_high(entry), i)
        )
        merge_index = _unpack_low(array_min(ranked_indices)).cast("int")
        merged = _let(merge_index, lambda i: merge_at(entries, i))
        return when(_unpack_high(array_min(entries)) < no_rank, merged).otherwise(
            entries
        )

    def extract_ids(entries: Column) -> Column:
        return transform(
            F.slice(entries, 2, _NO_RANK), lambda entry: _unpack_low(entry).cast("int")
        )

    padding = array(_pack_pair(no_rank, no_rank))
    entries = transform(ids, lambda token, i: pack_entry(token, get(ids, i + 1)))
    return aggregate(
        ids, flatten(array(padding, entries)), apply_next_merge, extract_ids
    )


def _apply_merges_in_rank_order(ids: Column, rank_map: Column) -> Column:
    """Apply each vocabulary merge to all matching pairs, in rank order and in linear time.

    The state holds the ids serialized as a string such as ``<71><68>``, plus all ids seen so far.
    """

    def serialize_ids(tokens: Column) -> Column:
        return concat(
            lit("<"), array_join(tokens.cast("array<string>"), "><"), lit(">")
        )

    def apply_merge(state: Column, merge: Column) -> Column:
        left = _unpack_high(merge["key"])
        right = _unpack_low(merge["key"])
        rank = merge["value"]
        text = state["text"]
        seen = state["seen"]
        pair = serialize_ids(array(left, right))
        has_pair = (
            array_contains(seen, left)
            & array_contains(seen, right)
            & text.contains(pair)
        )
        merged = replace(text, pair, serialize_ids(array(rank))).alias("text")
        next_state = struct(merged, array_append(seen, rank).alias("seen"))
        return when(has_pair, next_state).otherwise(state)

    def extract_ids(state: Column) -> Column:
        return regexp_extract_all(state["text"], lit(r"\d+"), 0).cast("array<int>")

    entries = flatten(transform(rank_map, lambda shard: map_entries(shard)))
    merges = array_sort(entries, lambda a, b: (a["value"] - b["value"]).cast("int"))
    initial_state = struct(
        serialize_ids(ids).alias("text"), array_distinct(ids).alias("seen")
    )
    return aggregate(merges, initial_state, apply_merge, extract_ids)


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], word_cache: pa.Table, most: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per sub-batch: document ids, distinct words and per-document word indices.

    Cached words are emitted as their ``known`` token ids, and all other words as bytes.
    """
    for batch in batches:
        offsets = batch["words"].offsets.to_numpy().astype(np.int64)
        sub_batch_ids = offsets[:-1] * (offsets[-1] // most + 1) // (offsets[-1] + 1)
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(sub_batch_ids)) + 1), len(batch)]
        ):
            words = (
                batch["words"][start:end]
                .flatten()
                .cast(pa.binary())
                .dictionary_encode()
            )
            cache_indices = find_word_indices(words.dictionary, word_cache["word"])
            cached_ids = (
                word_cache["ids"]
                .take(pa.array(cache_indices, mask=cache_indices < 0))
                .combine_chunks()
            )
            uncached_words = pc.if_else(
                cached_ids.is_null(), words.dictionary, b""
            ).to_pylist()
            word_bytes = np.frombuffer(b"".join(uncached_words), np.uint8).astype(
                np.int16
            )
            byte_offsets = np.cumsum([0, *map(len, uncached_words)], dtype=np.int32)
            word_offsets = (offsets[start : end + 1] - offsets[start]).astype(np.int32)
            sub_batch = {
                "doc_id": batch["doc_id"][start:end],
                "known": cached_ids,
                "words": pa.ListArray.from_arrays(byte_offsets, word_bytes),
                "numbers": pa.ListArray.from_arrays(word_offsets, words.indices),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in sub_batch.items()
                }
            )


class BytePairs:
    """A BPE tokenizer built from trained ranks, which are the token ids, contiguous from 0."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must run from 0 without gaps or repeats")
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token")
        self._ranks, self._pattern = ranks, pattern
        self._tokens = sorted(ranks, key=ranks.get)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairs":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def _rank_map(self) -> Column:
        """Sharded map from each mergeable id pair to the merged token's rank, which is its id."""
        shards = [{} for _ in range(_NUM_SHARDS)]
        for token, rank in self._ranks.items():
            if len(token) > 1:
                left, right = _find_merge_pair(token, self._ranks)
                pair = left << _ID_BITS | right
                shards[pair % _NUM_SHARDS][pair] = rank
        return _literal(shards, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )

    def _split(self) -> Column:
        return regexp_extract_all(text_or_empty(), lit(f"(?U){self._pattern}"), 0)

    def _encode_split(
        self,
        pretokenized: DataFrame,
        word_cache: pa.Table | None,
        words_per_run: int,
        long_word: int,
    ) -> DataFrame:
        """Encode each row's ``words`` array, returning ``doc_id`` and token ``ids``."""
        broadcast_cache = pretokenized.sparkSession.sparkContext.broadcast(
            word_cache or _COMMON_WORDS_SCHEMA.empty_table()
        )
        sub_batches = pretokenized.mapInArrow(
            lambda batches: _dictionary_encode_words(
                batches, broadcast_cache.value, words_per_run
            ),
            StructType()
            .add("doc_id", ArrayType(pretokenized.schema["doc_id"].dataType))
            .add("known", ArrayType(ArrayType(IntegerType())))
            .add("words", ArrayType(ArrayType(ShortType())))
            .add("numbers", ArrayType(ArrayType(IntegerType()))),
        )
        byte_ids = _literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )

        def encode_words(rank_map: Column) -> Column:
            def apply_merges(ids: Column) -> Column:
                long_word_case = when(
                    size(ids) >= long_word, _apply_merges_in_rank_order(ids, rank_map)
                )
                return long_word_case.otherwise(_merge_lowest_rank_pairs(ids, rank_map))

            def encode_word(cached_ids: Column, word: Column) -> Column:
                return coalesce(
                    cached_ids,
                    _let(transform(word, lambda byte: byte_ids[byte]), apply_merges),
                )

            return zip_with("known", "words", encode_word)

        def assemble_documents(encoded_words: Column) -> Column:
            return transform(
                "numbers",
                lambda indices: flatten(transform(indices, lambda i: encoded_words[i])),
            )

        ids = _let(_let(self._rank_map, encode_words), assemble_documents)
        return sub_batches.select(
            inline_outer(arrays_zip("doc_id", ids)).alias("doc_id", "ids")
        )

    def common_words(
        self,
        documents: DataFrame,
        sample: int = COMMON_WORDS_SAMPLE_SIZE,
        most: int = MAX_COMMON_WORDS,
    ) -> pa.Table:
        """Precompute token ids for the ``most`` frequent short words in about ``sample`` documents.

        The result is only a cache: ``encode`` returns the same ids with any such table, or none.
        """
        sampled = documents.sample(min(sample / max(documents.count(), 1), 1.0), seed=0)
        words = sampled.select(explode(self._split()).alias("word"))
        counts = (
            words.where(octet_length("word") <= _MAX_COMMON_BYTES)
            .groupBy("word")
            .count()
        )
        top_words = counts.orderBy(desc("count")).limit(most)
        repartitioned = top_words.repartition(
            documents.sparkSession.sparkContext.defaultParallelism
        )
        pretokenized = repartitioned.select(
            col("word").cast("binary"), array("word")
        ).toDF("doc_id", "words")
        encoded = self._encode_split(
            pretokenized, None, WORDS_PER_BATCH, LONG_WORD_THRESHOLD
        )
        return encoded.toDF(*_COMMON_WORDS_SCHEMA.names).toArrow()

    def encode(
        self,
        documents: DataFrame,
        word_cache: pa.Table | None = None,
        words_per_run: int = WORDS_PER_BATCH,
        long_word: int = LONG_WORD_THRESHOLD,
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` per ``text``, without truncation or special tokens.

        Null or empty text yields no ids. Rows with a null or duplicate ``doc_id`` are still encoded,
        and other columns are not read. The cache and size parameters do not affect the ids.
        """
        pretokenized = documents.select("doc_id", self._split().alias("words"))
        return self._encode_split(pretokenized, word_cache, words_per_run, long_word)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. Null returns null; unknown ids are skipped."""
        return _concat_pieces(ids, self._tokens)

    def as_uint32(self, ids: Column) -> Column:
        """Serialize an array of token ids as little-endian uint32, the format trainers read."""
        return _concat_pieces(
            ids, [rank.to_bytes(4, "little") for rank in range(len(self._tokens))]
        )
