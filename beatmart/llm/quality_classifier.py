"""Score document quality with a weighted k-nearest-neighbours classifier in a latent space.

Texts are represented as bags of hashed terms. A truncated SVD of the labelled examples defines the
latent space (Deerwester et al., "Indexing by Latent Semantic Analysis", 1990). The labelled vectors
are broadcast, and every document is compared with all of them, one batch at a time.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from beatmart.llm.examples import collect_examples
from beatmart.llm.texts import Words, count_terms, normalize_rows, with_text_fields
from beatmart.session import broadcast_with_code, ship_module_by_value

ship_module_by_value(__name__)

MAX_EXAMPLES = 4096
DIMENSIONS = 48
NEIGHBOURS = 15

# All prose is somewhat similar, so votes are weighted by a high power of the cosine similarity.
_SIMILARITY_EXPONENT = 8
_WORD_TERMS = 512
# ASCII character classes for word-shape features. Non-ASCII bytes count as lowercase letters,
# and all remaining characters fall into one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_BYTE_TO_CLASS = np.full(256, len(_CHARACTER_CLASSES))
_BYTE_TO_CLASS[0x80:] = 0
for _kind, _characters in enumerate(_CHARACTER_CLASSES):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind


def term_weights(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of each text's term frequencies.

    Each word contributes three terms: its hash, its shape (the classes of its first and last two
    characters), and whether it repeats the previous word or is part of a repeated trigram.
    """
    words = Words(texts)
    num_texts = len(texts)
    num_classes = len(_CHARACTER_CLASSES) + 1
    positions = words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1
    first, second_last, last = (_BYTE_TO_CLASS[words.data[pos]] for pos in positions)
    repeat_flags = 2 * words.in_repeated_window(3)
    repeat_flags[1:] += (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    counts = [
        count_terms(
            words.owners, words.hashes & (_WORD_TERMS - 1), num_texts, _WORD_TERMS
        ),
        count_terms(
            words.owners,
            (first * num_classes + second_last) * num_classes + last,
            num_texts,
            num_classes**3,
        ),
        count_terms(words.owners, repeat_flags, num_texts, 4),
    ]
    return normalize_rows(np.sqrt(np.hstack(counts)))


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model holding the latent-space projection and the projected labelled examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: list[bytes]) -> np.ndarray:
        """Return the similarity-weighted fraction of positive nearest neighbours for each text."""
        prior = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return prior
        similarities = (
            normalize_rows(term_weights(texts) @ self.projection) @ self.vectors.T
        )
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
        # The tolerance treats identical examples as ties despite floating-point rounding.
        rows, examples = np.nonzero(
            similarities > np.maximum(kth_similarity - 1e-12, 0)[:, None]
        )
        weights = similarities[rows, examples] ** _SIMILARITY_EXPONENT
        total_weight = np.bincount(rows, weights, len(texts))
        positive_weight = np.bincount(rows, weights * self.labels[examples], len(texts))
        return np.divide(
            positive_weight, total_weight, out=prior, where=total_weight > 0
        ).round(9)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> NeighbourClassifier:
    """Fit the classifier on ``labels``, which has ``doc_id`` and ``label`` (1 = good, 0 = bad).

    At most ``max_examples`` labelled documents are used, which bounds the broadcast size.
    """
    features, targets = collect_examples(documents, labels, term_weights, max_examples)
    features = features.astype(np.float64)
    _, eigenvectors = np.linalg.eigh(features.T @ features)
    projection = np.ascontiguousarray(
        eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
    )
    return NeighbourClassifier(
        projection, normalize_rows(features @ projection), targets == 1, neighbours
    )


def score_quality(documents: DataFrame, classifier: NeighbourClassifier) -> DataFrame:
    """Add a ``score`` from 0 to 1 based on the full ``text``; higher means more likely to be good.

    All examples tied with the k-th neighbour vote. A text with no similar example, such as a null
    or empty one, gets the fraction of positive examples, or 0.5 if the training set was empty.
    Duplicate rows get the same score, and an existing ``score`` column is replaced. No shuffle is
    required.
    """
    model = broadcast_with_code(documents.sparkSession, classifier)
    return with_text_fields(
        documents, lambda texts: {"score": model.value.vote(texts)}, "score double"
    )
