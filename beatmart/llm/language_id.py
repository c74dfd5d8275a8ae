"""Two-stage language identification: predict the family, then the language within that family.

Both stages use linear SVMs over hashed byte n-grams. Each second-stage classifier is trained on
just two related languages, so its weights focus on the features that distinguish them.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatmart.llm.examples import collect_examples
from beatmart.llm.svm import OneVersusOne
from beatmart.llm.texts import normalize_rows, with_text_fields
from beatmart.session import broadcast_with_code, ship_module_by_value

ship_module_by_value(__name__)

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
# ISO 639-1 codes grouped by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 12
_SVM_COST = 10.0
# Knuth's constant for 32-bit multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_NON_LETTER_BYTES = bytes(
    code for code in range(0x80) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
_BLANK_BIGRAM = int.from_bytes(b"  ")


def _ngram_counts(text: bytes) -> np.ndarray:
    normalized = (
        text.decode(errors="replace").lower().encode().translate(_NON_LETTERS_TO_SPACES)
    )
    data = np.frombuffer(b" %b  " % normalized, np.uint8).astype(np.uint32)
    bigrams = data[:-1] << 8 | data[1:]
    trigrams = bigrams[:-1] << 8 | data[2:]
    ngrams = np.concatenate(
        [bigrams[bigrams != _BLANK_BIGRAM], trigrams[bigrams[:-1] != _BLANK_BIGRAM]]
    )
    return np.bincount(
        ngrams * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS), minlength=1 << _FEATURE_BITS
    )


def ngram_weights(texts: list[bytes]) -> np.ndarray:
    """Return square-root byte bigram and trigram frequencies per text, ignoring ASCII non-letters."""
    return normalize_rows(np.sqrt([_ngram_counts(text) for text in texts]))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: list[bytes]) -> dict[str, Sequence]:
        """Predict each text's language, scored as P(family) * P(language | family)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = [
                any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
            ]
            features = ngram_weights(texts)
            families, family_probs = self.families.predict(features)
            for family, classifier in self.languages.items():
                mask = (families == family) & has_letters
                languages[mask], language_probs = classifier.predict(features[mask])
                scores[mask] = family_probs[mask] * language_probs
        return {"lang_pred": languages, "score": scores.round(9)}


def fit_language_identifier(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageIdentifier:
    """Train on the rows that have a ``doc_id``, a ``lang`` and a ``text`` containing letters.

    Uses at most ``max_examples`` rows, roughly balanced across languages.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    features, language_labels = collect_examples(
        documents, labels, ngram_weights, max_examples, True
    )
    has_letters = features.any(axis=1)
    features, language_labels = features[has_letters], language_labels[has_letters]
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    family_labels = np.array(
        [family_by_language.get(code, code) for code in language_labels]
    )
    language_classifiers = {
        family: OneVersusOne.fit(
            features[family_labels == family],
            language_labels[family_labels == family],
            _SVM_COST,
        )
        for family in np.unique(family_labels)
    }
    return LanguageIdentifier(
        OneVersusOne.fit(features, family_labels, _SVM_COST), language_classifiers
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and a confidence ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Duplicate rows get the same prediction, and existing columns with these
    names are overwritten. No shuffle is required.
    """
    model = broadcast_with_code(documents.sparkSession, identifier)
    return with_text_fields(
        documents,
        lambda texts: model.value.predict(texts),
        "lang_pred string, score double",
    )
