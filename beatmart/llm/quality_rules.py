"""Quality filters based on count heuristics and a trusted-to-raw corpus likelihood ratio.

Both models are multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023). There is no resampling here: the mean log
ratio per n-gram is compared with a fixed threshold, so the result is deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatmart.llm.texts import (
    WHITE_SPACE,
    Words,
    iter_text_slices,
    text_or_empty,
    with_text_fields,
)
from beatmart.session import run_concurrently, ship_module_by_value

ship_module_by_value(__name__)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
BUCKETS = 1 << 16
# A text passes unless its average n-gram is over roughly 10% rarer in trusted than in raw text.
MIN_LOG_RATIO = -0.1

# Additive smoothing for both models, so that low-count buckets have little influence.
_PSEUDO_COUNT = 16
_NON_WORD_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def _hash_ngrams(words: Words, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    bigram_starts, bigram_hashes = words.windows(2)
    hashes = np.concatenate([words.hashes, bigram_hashes])
    text_indices = np.concatenate([words.owners, words.owners[bigram_starts]])
    return text_indices, ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def ngram_counts(documents: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in iter_text_slices(
            text.as_py() for batch in batches for text in batch[0]
        ):
            counts += np.bincount(
                _hash_ngrams(Words(texts), num_buckets)[1], minlength=num_buckets
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, ngrams long")
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Estimate each bucket's log-likelihood ratio of ``trusted`` to ``raw`` text.

    Both corpora are counted in full. Raw counts are scaled to the trusted total before both are
    smoothed, so a small trusted corpus gives log ratios near 0, and an empty one gives all zeros.
    """
    trusted_counts, raw_counts = run_concurrently(
        raw.sparkSession,
        lambda: ngram_counts(trusted, num_buckets),
        lambda: ngram_counts(raw, num_buckets),
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: list[bytes], log_ratios: np.ndarray) -> dict:
    words, num_texts = Words(texts), len(texts)
    text_indices, buckets = _hash_ngrams(words, len(log_ratios))
    repeat_text_indices = words.owners[words.in_repeated_window(REPEAT_WINDOW)]
    num_ngrams = np.maximum(2 * words.counts - 1, 1)
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": np.bincount(repeat_text_indices, minlength=num_texts),
        "log_ratio": np.bincount(text_indices, log_ratios[buckets], minlength=num_texts)
        / num_ngrams,
    }


def apply_quality_rules(
    documents: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and filter flags computed from each row's full ``text``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in 5-grams that occur more than once in the text;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams;
    - ``base_failed``: the text has fewer than 10 words, or over 20% are in repeated 5-grams;
    - ``kept``: ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.

    A null or empty text gets 0 for every metric and fails. Duplicate rows get the same result.
    Existing columns with these names are replaced. No shuffle is required.
    """
    model = documents.sparkSession.sparkContext.broadcast(log_ratios)
    with_metrics = with_text_fields(
        documents, lambda texts: _compute_metrics(texts, model.value), _METRICS_SCHEMA
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    is_kept = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": is_kept})
