"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data folder. All stages
except the last only filter rows, preserving every input column regardless of its name. Empty
input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from beatmart.llm.exact_dedup import TextIndex
from beatmart.llm.language_id import fit_language_identifier, identify_languages
from beatmart.llm.near_dedup import drop_near_duplicates
from beatmart.llm.packing import pack_pieces, tokenize_into_pieces
from beatmart.llm.quality_classifier import fit_quality_classifier, score_quality
from beatmart.llm.queries import (
    MIN_QUALITY_SCORE,
    PACKING_TOKENIZER,
    quality_labels,
    read_table,
    tokenizer_file,
)
from beatmart.storage.scratch import materialize_as_table

# Guessing both the language family and the language gives a baseline score of 0.25.
MIN_LANGUAGE_SCORE = 0.3
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to cap the Arrow batch size, unless the session already sets a limit.

    Python workers are reused across stages and retain the memory allocated for the largest batch.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES[0], None) is None:
            spark.conf.set(*_BATCH_BYTES)
        return stage(spark, docs_df, sf_dir)

    return wrapper


def _nest_rows(docs_df: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text`` so that scorers cannot overwrite its columns."""
    return docs_df.select(struct("*").alias("row"), "text")


def _filter_by_min_score(scored_df: DataFrame, min_score: float) -> DataFrame:
    return scored_df.where(col("score") >= min_score).select("row.*")


@_with_arrow_batch_limit
def keep_good_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality.

    All documents are kept if there are no labels. Null or empty text is scored with the fraction
    of labels that are positive.
    """
    model = fit_quality_classifier(docs_df, quality_labels(spark, sf_dir))
    return _filter_by_min_score(
        score_quality(_nest_rows(docs_df), model), MIN_QUALITY_SCORE
    )


@_with_arrow_batch_limit
def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    If no document has a language label, there is no training data and all documents are kept.
    """
    model = fit_language_identifier(docs_df)
    if not model.languages:
        return docs_df
    return _filter_by_min_score(
        identify_languages(_nest_rows(docs_df), model), MIN_LANGUAGE_SCORE
    )


@_with_arrow_batch_limit
def keep_one_of_equal_texts(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, treating null as empty and keeping one row with the largest ID."""
    return TextIndex(spark).add(docs_df).documents()


@_with_arrow_batch_limit
def keep_one_of_near_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs_df)


@_with_arrow_batch_limit
def pack_into_sequences(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence."""
    return pack_pieces(tokenize_into_pieces(docs_df, tokenizer_file(PACKING_TOKENIZER)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each result to shared storage."""
    docs_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize_as_table(stage(spark, docs_df, sf_dir))
    return docs_df
