import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatmart.llm import packing, queries
from beatmart.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from beatmart.operators.columns import literal_frame
from tests.llm.corpus import make_documents_df, generate_text, read_texts
from tests.support import assert_same_rows, sorted_rows


def ids_of(filename: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(filename))
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(packed) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    placements = packed.select(["sequence_id", "offset", "length"])
    for sequence_id, offset, length in sorted(sorted_rows(placements)):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def test_packs_every_token_once_with_high_utilisation(setting):
    doc_ids, texts = zip(*read_texts(setting[1]))
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(as_bytes(piece)))
        for doc_id, ids in zip(doc_ids, ids_of(queries.PACKING_TOKENIZER, list(texts)))
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    packed = queries.packed_pieces(*setting).toArrow()
    assert_same_rows(packed.drop(["sequence_id", "offset"]), expected)
    lengths = sequence_lengths(packed)
    assert (
        max(lengths) <= 2048
        and len(lengths) <= math.ceil(sum(lengths) / 2048 * 1.005) + 1
    )


def test_two_pieces_replace_the_shortest_if_they_fit_better():
    lengths = [5, 4, 4, 3, 2, 2]
    sequences = best_two_fit(lengths, 10)
    assert [[lengths[n] for n in sequence] for sequence in sequences] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@given(st.lists(st.integers(0, 20), max_size=60))
def test_assigns_each_piece_once_within_capacity(lengths):
    sequences = best_two_fit(lengths, 20)
    assert sorted(piece for sequence in sequences for piece in sequence) == list(
        range(len(lengths))
    )
    assert all(
        sum(lengths[piece] for piece in sequence) <= 20 for sequence in sequences
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 0 to 10"):
        best_two_fit([11], 10)


def test_pooled_packing_carries_over_leftovers_and_is_deterministic(strained_spark):
    rng = random.Random(1)
    rows = [(n // 2, 0, rng.randint(1, 60), "old") for n in range(600)] + [(None,) * 4]
    schema = "doc_id long, piece int, length long, offset string"
    pieces = literal_frame(strained_spark, rows, schema)
    packed = pack_pieces(pieces, capacity=100, pool_pieces=50).toArrow()
    lengths = sequence_lengths(packed)
    assert packed.num_rows == 601 and max(lengths) <= 100
    assert len(lengths) <= 1.03 * sum(lengths) / 100
    assert_same_rows(
        pack_pieces(pieces.repartition(3), capacity=100, pool_pieces=50), packed
    )


def test_assembled_sequences_preserve_ids_including_whitespace_tokens(spark):
    texts = [generate_text(n, 10) + "  \n" for n in range(9)]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, texts),
        queries.tokenizer_file("byte_bpe_50k.json"),
        100,
    )
    ids = ids_of("byte_bpe_50k.json", texts)
    sequences = assemble_sequences(pack_pieces(pieces, 100)).collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(9))
    for sequence in sequences:
        assert sequence.ids == b"".join(
            as_bytes(ids[doc_id]) for doc_id in sequence.doc_ids
        )


def word_encoder() -> packing._Encoder:
    tokenizer_path = Path(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    return packing._Encoder(tokenizer_path.read_text(encoding="utf-8"))


def assert_ids_of_whole_texts(encoder: packing._Encoder, texts: list[str]) -> None:
    expected = [as_bytes(ids[:-1]) for ids in ids_of(queries.PACKING_TOKENIZER, texts)]
    assert encoder(pa.array(texts, pa.string())) == expected


def test_tokenizes_each_word_once_regardless_of_case_and_punctuation(monkeypatch):
    encoder, encode_inputs = word_encoder(), []
    encoder(pa.array(["start"]))
    encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda batch: encode_inputs.extend(batch.tolist()) or encode(batch),
    )
    stems = ["".join(letters) for letters in product("abnéß", repeat=4)]
    assert_ids_of_whole_texts(
        encoder, [f"Q{stem} q{stem}, q{stem}. q{stem}" for stem in stems]
    )
    assert len(" ".join(encode_inputs).split()) <= len(stems) + 2
    assert len(encode_inputs) < len(stems) / 10


@pytest.mark.parametrize("remembered", [0, 1 << 20])
def test_edge_case_words_match_full_text_tokenization(remembered, monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORD_BYTES", remembered)
    monkeypatch.setattr(packing, "_REMEMBERED_PART_BYTES", remembered)
    # These garbled texts are synthetic test data.
    fragments = [
        *"aAJsStÉßÿİΣ漢×7.,'!<|_ \t\n\x1c\x00\xa0\u0301\u030c\u0338",
        "'ll",
        "<|endoftext|>",
    ]
    rng, encoder = random.Random(1), word_encoder()
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)
        ]
        assert_ids_of_whole_texts(encoder, texts)
