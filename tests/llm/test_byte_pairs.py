import base64
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from beatmart.llm import queries
from beatmart.llm.byte_pairs import SPLIT_PATTERN, BytePairs
from tests.llm.corpus import make_documents_df, read_texts
from tests.support import assert_same_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def ranked(*tokens: bytes) -> dict[bytes, int]:
    return {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **encoding_kwargs).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(setting):
    lines = (
        Path(queries.tokenizer_file(queries.BYTE_PAIR_RANKS)).read_bytes().splitlines()
    )
    encode = make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )

    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in read_texts(setting[1])
    ]
    assert_same_rows(queries.byte_pair_round_trip(*setting), expected)


@pytest.mark.parametrize("long_word", [1, 1000], ids=["sweep", "pair by pair"])
def test_overlapping_merges_apply_by_rank_then_left_to_right(spark, long_word):
    ranks = ranked(
        b"aa", b"ab", b"bb", b"aaaa", b"ba", b"aab", b"aaa", b"abab", b" a", b"  "
    )
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabb é", k=length)) for length in range(120)]
    tokenizer = BytePairs(ranks)
    encode = make_reference_encoder(ranks)
    documents = make_documents_df(spark, texts)
    common_words = tokenizer.common_words(documents, sample=30, most=5)
    assert common_words.num_rows == 5
    encoded = tokenizer.encode(
        documents, common_words, words_per_run=40, long_word=long_word
    )
    actual = encoded.withColumn("bytes", tokenizer.decode(col("ids")))
    assert_same_rows(
        actual, [(n, encode(text), text.encode()) for n, text in enumerate(texts)]
    )


def test_decode_preserves_invalid_utf8_bytes(spark):
    decode = BytePairs(ranked()).decode
    null_ids = lit(None).cast("array<int>")
    actual = spark.range(1).select(decode(lit([255, 0, 999, 195])), decode(null_ids))
    assert actual.collect() == [(b"\xff\0\xc3", None)]


def test_rejects_invalid_bpe_vocabulary(spark):
    with pytest.raises(ValueError, match="Every single byte"):
        BytePairs({b"a": 0})
    with pytest.raises(ValueError, match="merges of lower rank"):
        BytePairs(ranked(b"abc")).encode(make_documents_df(spark, ["abc"]))
