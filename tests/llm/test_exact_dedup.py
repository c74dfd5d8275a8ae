from collections import Counter

import pytest

from beatmart.llm.exact_dedup import TextIndex
from beatmart.storage.files import MetadataLog
from tests.llm.corpus import make_documents_df
from tests.support import Stop, assert_same_rows, stop

# Skewed input: a third of the rows are duplicates of one text.
TEXTS = [f"text {n * n % 47}" if n % 3 else "hot" for n in range(150)] + [
    None,
    "",
    "Hot",
    "hot ",
]


def expected_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    texts = [text or "" for text in texts]
    max_ids = {text: n for n, text in enumerate(texts)}
    counts = Counter(texts)
    return [
        (n, max_ids[text], counts[text], n == max_ids[text])
        for n, text in enumerate(texts)
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(strained_spark):
    documents = make_documents_df(strained_spark, TEXTS)
    index = TextIndex(strained_spark, bucket_bytes=100, key_bits=3).add(documents)
    assert_same_rows(index.groups_of(documents), expected_duplicate_groups(TEXTS))


def test_hash_directory_doubles_on_bucket_overflow(spark, tmp_path, monkeypatch):
    def open_index() -> TextIndex:
        return TextIndex(spark, str(tmp_path), bucket_bytes=400)

    assert [
        bucket.depth
        for bucket in open_index().add(make_documents_df(spark, TEXTS[:4])).buckets
    ] == [0]
    second_batch = make_documents_df(spark, TEXTS[4:], first=4)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MetadataLog, "add", stop)
        open_index().add(second_batch)
    buckets = open_index().add(second_batch).buckets

    depth = max(bucket.depth for bucket in buckets)
    slots = range(1 << depth)
    assert depth >= 3 and sorted(
        n for bucket in buckets for n in slots[bucket.slots(depth)]
    ) == [*slots]
    assert_same_rows(
        open_index().groups_of(make_documents_df(spark, TEXTS)),
        expected_duplicate_groups(TEXTS),
    )

    updated_index = open_index().add(
        make_documents_df(spark, ["hot"], first=len(TEXTS))
    )
    assert len(set(buckets) - set(updated_index.buckets)) == 1
    texts = [*TEXTS, "hot"]
    expected = [
        (n, texts[n])
        for n, _, _, is_kept in expected_duplicate_groups(texts)
        if is_kept
    ]
    assert_same_rows(updated_index.documents(), expected)
