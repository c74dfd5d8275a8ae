"""Queries that run each training-data operator on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html). When an operator's output is large, the query returns digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from beatmart.llm.byte_pairs import BytePairs
from beatmart.llm.exact_dedup import TextIndex
from beatmart.llm.language_id import fit_language_identifier, identify_languages
from beatmart.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from beatmart.llm.minhash import MinHash
from beatmart.llm.near_dedup import near_duplicate_groups
from beatmart.llm.packing import pack_pieces, tokenize_into_pieces
from beatmart.llm.quality_classifier import fit_quality_classifier, score_quality
from beatmart.llm.quality_rules import apply_quality_rules, fit_log_ratios
from beatmart.llm.site_templates import extract_main_text
from beatmart.llm.texts import text_or_empty
from beatmart.llm.url_filter import ALLOW, BLOCK, RuleTrie, apply_url_rules
from beatmart.operators.joins import broadcast_if_small

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as ``doc_id`` and ``label`` (1 = good, 0 = bad)."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the id string's CRC32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        documents, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags, using documents labelled good as the trusted corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        quality_labels(spark, data_dir)
        .where(col("label") == 1)
        .select("doc_id")
        .distinct()
    )
    trusted = documents.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    evaluated = apply_quality_rules(documents, fit_log_ratios(trusted, documents))
    return evaluated.select(*evaluated.drop("text", "log_ratio").columns, "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, RuleTrie(URL_RULES)).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 80% Jaccard similarity of word bigrams."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document and the number of documents sharing its text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return TextIndex(spark).add(documents).groups_of(documents, digest)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BytePairs.from_file(tokenizer_file(BYTE_PAIR_RANKS, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents")
    ids = col("ids")
    return tokenizer.encode(documents, tokenizer.common_words(documents)).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(tokenizer.as_uint32(ids), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(ids), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    model = fit_quality_classifier(
        documents, quality_labels(spark, data_dir).where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, fit_language_identifier(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the blocks that matched its site template."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of frequent lines removed and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = apply_keep_bitmaps(documents, build_keep_bitmaps(documents))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
