"""Collect a bounded, deterministic sample of labelled documents as a training matrix."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, pmod, xxhash64

from beatmart.llm.texts import text_or_empty, with_text_fields
from beatmart.session import ship_module_by_value
from beatmart.storage.scratch import materialize

ship_module_by_value(__name__)

_HASH_RANGE = 1 << 53
# Oversample in the hash filter so that sampling variance is unlikely to leave too few rows.
_OVERSAMPLING_FACTOR = 2


def _sample_by_hash(labelled: DataFrame, limit: int, balanced: bool) -> DataFrame:
    """Sample up to ``limit`` rows by id hash, sorting only about twice that many rows."""
    label_counts = dict(labelled.groupBy("label").count().limit(limit + 1).collect())
    if len(label_counts) > limit:
        raise ValueError(f"{limit} examples are too few to have one of every label")
    if not label_counts:
        return labelled
    total_count = sum(label_counts.values())
    scales = {
        label: count * len(label_counts) if balanced else total_count
        for label, count in label_counts.items()
    }
    scale_map = create_map(*(lit(value) for entry in scales.items() for value in entry))
    sort_key = (
        pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
        / _HASH_RANGE
        * scale_map[col("label")]
    )
    return (
        labelled.where(sort_key < _OVERSAMPLING_FACTOR * limit)
        .orderBy(sort_key, "doc_id", "label")
        .limit(limit)
    )


def collect_examples(
    documents: DataFrame,
    labels: DataFrame,
    featurize: Callable[[list[bytes]], np.ndarray],
    limit: int,
    balanced: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and labels for at most ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with nulls or no matching document are
    ignored, and duplicates count once. If several texts share an id, the lexicographically smallest
    is used. A ``balanced`` sample has roughly equal class sizes. Ids are sampled before any text is
    read, and features are computed on the executors and collected as float16.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    labelled = labels.select(col("doc_id").cast("long"), "label").dropna().distinct()
    labelled = labelled.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_labels = broadcast(_sample_by_hash(materialize(labelled), limit, balanced))
    sample = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def serialize_features(batch: list[bytes]) -> dict[str, list[bytes]]:
        return {
            "features": [row.tobytes() for row in featurize(batch).astype(np.float16)]
        }

    rows = sorted(
        with_text_fields(sample, serialize_features, "features binary")
        .drop("text")
        .collect()
    )
    matrix = np.frombuffer(b"".join(row.features for row in rows), np.float16)
    n_features = featurize([b""]).shape[1]
    return matrix.reshape(-1, n_features), np.array([row.label for row in rows])
