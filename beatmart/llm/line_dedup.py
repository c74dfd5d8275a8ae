"""Remove lines duplicated across many documents, using only built-in DataFrame functions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so
that each key's first occurrence is processed before the rest. The result is a compressed keep
bitmap per document, which ``apply_keep_bitmaps`` applies wherever the filtered text is needed.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc_nulls_last,
    first,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from beatmart.functions.evaluation import evaluate_once
from beatmart.llm.texts import WHITE_SPACE, text_or_empty
from beatmart.operators.joins import join_null_safe, materialize_for_shuffle
from beatmart.session import shuffle_partitions
from beatmart.storage.scratch import materialize_as_table

MIN_KEY_LENGTH = 40
MIN_DOCUMENTS = 5

# A line key is identified by two independent 64-bit hashes.
_LINE_KEY = ["key_high", "key_low"]
# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. For pure ASCII text, use ``lower``, which is equivalent and much faster."""
    fallback = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(fallback)


def _bitmap_word_index(position: Column) -> Column:
    return shiftright(position, 6)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position % 64)


def _extract_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and hashes of each trimmed line of at least ``min_length``."""
    texts = documents.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), "text"
    )
    lines = texts.select(
        *_DOCUMENT_KEY,
        posexplode(_split_lines(text_or_empty())).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE)).alias("line")
    lines = lines.select(*_DOCUMENT_KEY, "position", evaluate_once(stripped))
    eligible_lines = lines.where(length("line") >= min_length)
    keys = eligible_lines.withColumn("key", _lower_ascii(col("line")))
    hashes = (
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(_LINE_KEY)
    )
    return keys.select(*_DOCUMENT_KEY, "position", *hashes)


def _find_hot_keys(occurrences: DataFrame) -> DataFrame:
    """Find keys with more rows than an average partition. There are fewer such keys than partitions.

    Their first document and document count are pre-aggregated, so that their occurrences do not
    have to be shuffled to a single task.
    """
    rows_per_partition = occurrences.count() / shuffle_partitions(
        occurrences.sparkSession
    )
    hot_keys = (
        occurrences.groupBy(*_LINE_KEY).count().where(col("count") > rows_per_partition)
    )
    hot_key_docs = occurrences.join(broadcast(hot_keys), _LINE_KEY, "left_semi").select(
        *_LINE_KEY, "doc_id"
    )
    aggregates = F.max("doc_id").alias("hot_first"), count("*").alias("hot_documents")
    return hot_key_docs.distinct().groupBy(*_LINE_KEY).agg(*aggregates)


def _find_lines_to_drop(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return occurrences of frequent keys, except those in each key's first (largest id) document."""
    with_hot_stats = occurrences.join(
        broadcast(_find_hot_keys(occurrences)), _LINE_KEY, "left"
    )
    salt = when(col("hot_documents").isNotNull(), xxhash64(*_DOCUMENT_KEY)).otherwise(0)
    partition_cols = [*_LINE_KEY, "salt"]
    doc_id_desc = desc_nulls_last("doc_id")
    partitioned = with_hot_stats.withColumn("salt", salt).repartitionByRange(
        *partition_cols
    )
    partitioned = partitioned.sortWithinPartitions(
        *partition_cols, doc_id_desc, "position"
    )

    window = Window.partitionBy(*partition_cols).orderBy(doc_id_desc)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumn("holder", dense_rank().over(window))
    with_key_stats = ranked.withColumns(
        {
            "first": coalesce("hot_first", first("doc_id").over(unbounded_window)),
            "documents": coalesce(
                "hot_documents", F.max("holder").over(unbounded_window)
            ),
        }
    )
    is_duplicate = ~col("doc_id").eqNullSafe(col("first"))
    return with_key_stats.where((col("documents") >= min_documents) & is_duplicate)


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, its lines are
    dropped from all of them except the one with the largest ``doc_id``. Rows that share an id count
    as one document, as do all rows with a null id, which ranks lowest.

    Line ``n`` is kept if bit ``n % 64`` of ``keep[n // 64]`` is set. Bitmap words with no dropped
    lines are omitted from the map, and documents with no dropped lines are omitted from the result.
    """
    occurrences = materialize_as_table(_extract_line_occurrences(documents, min_length))
    position = col("position")
    bitmap_words = _find_lines_to_drop(occurrences, min_documents).groupBy(
        *_DOCUMENT_KEY, _bitmap_word_index(position).alias("at")
    )
    bitmap_words = bitmap_words.agg(
        bitwise_not(bit_or(_bit_mask(position))).alias("bits")
    )
    bitmap = map_from_entries(sort_array(collect_list(struct("at", "bits"))))
    return bitmap_words.groupBy(*_DOCUMENT_KEY).agg(bitmap.alias("keep"))


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its kept lines, and add ``n_lines`` (original count) and ``n_dropped``.

    A null or empty text counts as one empty line and is returned as an empty string. All rows are
    returned, including duplicates. Existing columns with the output names are overwritten, and all
    other columns are preserved.
    """
    rows = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    )
    joined = join_null_safe(
        rows, materialize_for_shuffle(bitmaps).for_join(), _DOCUMENT_KEY, "left"
    )
    with_lines = joined.select(
        "row", "keep", _split_lines(text_or_empty("row.text")).alias("lines")
    )

    def should_keep_line(_: Column, position: Column) -> Column:
        bitmap_word = coalesce(
            try_element_at("keep", _bitmap_word_index(position)), lit(-1)
        )
        return bitmap_word.bitwiseAND(_bit_mask(position)) != 0

    filtered = with_lines.withColumn("kept", F.filter("lines", should_keep_line))
    row = (
        col("row")
        .withField("text", array_join("kept", "\n"))
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", (size("lines") - size("kept")).cast("long"))
    )
    return filtered.select(row.alias("row")).select("row.*")
