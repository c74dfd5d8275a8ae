"""Cluster near-duplicate documents with MinHash LSH, without materializing candidate pairs.

1. Documents with identical shingle sets are reduced to one representative.
2. Every member of an LSH bucket is compared with the bucket's pivot (its smallest id). This
   connects a cluster of near duplicates in time linear in its size.
3. If a bucket's non-pivot members still span several connected components, all cross-component
   pairs are compared, so no match within a bucket is missed.

Comparisons run in bounded-size tiles: first on signatures, then on the full shingle sets of the
remaining candidates. Each tile emits fewer edges than it has members.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from beatmart.llm.minhash import SIGNATURE_DTYPE, MinHash
from beatmart.llm.stars import star_components
from beatmart.llm.texts import text_or_empty, with_text_fields
from beatmart.operators.joins import (
    MaterializedFrame,
    broadcast_if_small,
    lookup,
    materialize_for_shuffle,
)
from beatmart.session import run_concurrently, ship_module_by_value
from beatmart.storage.scratch import materialize_as_table

ship_module_by_value(__name__)

# Target block weight, in shingles. A tile spans at most two blocks.
BLOCK_SHINGLES = 500_000
# Fixed overhead added to each document's shingle count, which bounds the documents per block.
_DOCUMENT_WEIGHT = 1000


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return lookup(
        df,
        materialize_for_shuffle(lookup_df),
        [key],
        "rows",
        how=how,
        null_matches=False,
    )


def _num_blocks(weight: Column, capacity: int) -> Column:
    return ceil(weight / capacity)


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_blocks_col))


def _bucket_members(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``doc_id`` and ``weight`` for each non-pivot bucket member."""
    band_bytes = minhash.rows * SIGNATURE_DTYPE.itemsize
    bands = (
        substring("signature", i * band_bytes + 1, band_bytes)
        for i in range(minhash.bands)
    )
    bucket_keys = array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members = shingle_sets.select(
        "doc_id", weight, explode_outer(bucket_keys).alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("rows")
    )
    members = _join_lookup(members, buckets.where(col("rows") > 1), "bucket")
    return materialize_as_table(members.where(col("doc_id") != col("pivot")))


def _build_pivot_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that pair a pivot with one block of the documents in its buckets."""
    pivot_pairs = members.select("pivot", "doc_id", "weight").distinct()
    num_blocks = _num_blocks(F.sum("weight"), capacity).alias("blocks")
    pivot_stats = pivot_pairs.groupBy("pivot").agg(num_blocks, count("*").alias("rows"))
    tile = xxhash64("pivot", _assign_block("blocks")).alias("tile")
    endpoints = posexplode(array("doc_id", "pivot")).alias("part", "doc_id")
    return (
        _join_lookup(pivot_pairs, pivot_stats, "pivot")
        .select(tile, endpoints)
        .distinct()
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, capacity: int
) -> DataFrame:
    """Build tiles that cover every cross-component pair of members within each bucket.

    A bucket's largest component by weight gets dedicated blocks, which need not be compared with
    each other. Buckets with identical members, such as when a few near duplicates collide in many
    bands, map to the same tiles.
    """
    members = members.join(components, "doc_id", "left")
    members = members.withColumn("part", coalesce("component_id", "doc_id"))
    component_stats = members.groupBy("bucket", "part").agg(
        F.sum("weight").alias("weight"),
        count("*").alias("rows"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("weight", "part"))["part"].alias("major"),
        _num_blocks(F.max("weight"), capacity).alias("major_blocks"),
        _num_blocks(F.sum("weight") - F.max("weight"), capacity).alias("minor_blocks"),
        F.sum("rows").alias("rows"),
        bit_xor("roster").alias("roster"),
    )
    unresolved = _join_lookup(
        members, bucket_stats.where(col("minor_blocks") > 0), "bucket"
    )

    is_major = col("part") == col("major")
    minor_blocks = col("minor_blocks")
    block = when(is_major, minor_blocks + _assign_block("major_blocks"))
    block = block.otherwise(_assign_block("minor_blocks"))
    fanout = when(is_major, minor_blocks).otherwise(minor_blocks + col("major_blocks"))
    replicated = unresolved.withColumn("other", explode(sequence(lit(0), fanout - 1)))
    tile = xxhash64("roster", least(block, "other"), greatest(block, "other")).alias(
        "tile"
    )
    return (
        replicated.where(block != col("other"))
        .select(tile, "part", "doc_id")
        .distinct()
    )


def _apply_per_tile(
    tiles: MaterializedFrame,
    contents: DataFrame,
    compare: Callable[..., Iterable[tuple]],
    *output_cols: str,
) -> DataFrame:
    """Apply ``compare(tile, parts, ids, contents)``, which yields integer rows, to each tile.

    ``contents`` must have ``doc_id`` and one binary column.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        tile_columns = (zip(*members) for _, members in groupby(rows, itemgetter(0)))
        results = (
            row
            for tile_ids, parts, ids, values in tile_columns
            for row in compare(tile_ids[0], np.array(parts), np.array(ids), values)
        )
        for chunk in batched(results, 10_000):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), names=list(output_cols)
            )

    joined = contents.toDF("doc_id", "content").join(tiles.for_join(), "doc_id")
    partitioned = joined.select("tile", "part", "doc_id", "content").repartition("tile")
    schema = ", ".join(f"{name} long" for name in output_cols)
    return partitioned.sortWithinPartitions("tile", "doc_id").mapInArrow(
        process_partition, schema
    )


def _find_duplicate_edges(
    tiles: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return id pairs that form a spanning forest of the verified matches in each tile."""

    def filter_candidates(tile, parts, ids, tile_signatures) -> Iterable[tuple]:
        is_candidate = minhash.plausible(parts, tile_signatures)
        return (
            (tile, *member) for member in zip(parts[is_candidate], ids[is_candidate])
        )

    def verify_candidates(tile, parts, ids, tile_texts) -> Iterable[tuple]:
        return ((ids[i], ids[j]) for i, j in minhash.confirmed(parts, tile_texts))

    candidates = _apply_per_tile(
        materialize_for_shuffle(tiles),
        signatures,
        filter_candidates,
        "tile",
        "part",
        "doc_id",
    )
    return _apply_per_tile(
        materialize_for_shuffle(candidates), texts, verify_candidates, "one", "other"
    )


def _find_connected_components(
    shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash, capacity: int
) -> DataFrame:
    members = _bucket_members(shingle_sets, minhash)
    # Only documents that share a bucket are compared, so filter out the rest once, up front.
    endpoints = explode(array("doc_id", "pivot")).alias("doc_id")
    candidates = broadcast_if_small(members.select(endpoints).distinct())

    def materialize_candidates(contents: DataFrame) -> DataFrame:
        return materialize_as_table(contents.join(candidates, "doc_id", "left_semi"))

    tiles, *contents = run_concurrently(
        shingle_sets.sparkSession,
        lambda: _build_pivot_tiles(members, capacity),
        lambda: materialize_candidates(shingle_sets.select("doc_id", "signature")),
        lambda: materialize_candidates(texts),
    )
    components = star_components(_find_duplicate_edges(tiles, *contents, minhash))
    new_edges = _find_duplicate_edges(
        _build_remaining_tiles(members, components, capacity), *contents, minhash
    )
    new_edges = materialize_as_table(new_edges)
    return (
        components
        if new_edges.isEmpty()
        else star_components(components.union(new_edges))
    )


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and only that id is kept. A
    text shorter than the shingle size counts as one shingle; a null text or one without words has
    no shingles and matches nothing. Ids should be unique: rows with the same id are all returned
    and share their edges. A row with a null id is only grouped with documents that have an
    identical shingle set. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sketch_schema = "n_shingles long, set_key binary, signature binary"
    sketches = materialize_as_table(
        with_text_fields(texts, minhash.sketch, sketch_schema).drop("text")
    )
    shingle_sets = sketches.groupBy("set_key", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    shingle_sets = materialize_as_table(shingle_sets)
    eligible_sets = shingle_sets.where(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    components = _find_connected_components(
        eligible_sets, texts, minhash, block_shingles
    )

    labelled = shingle_sets.join(components, "doc_id", "left")
    duplicate_sets = labelled.where((col("rows") > 1) | col("component_id").isNotNull())
    group = when(col("n_shingles") > 0, coalesce("component_id", "doc_id")).alias(
        "group"
    )
    joined = _join_lookup(
        sketches, duplicate_sets.select("set_key", "rows", group), "set_key", "left"
    )
    component_id = coalesce("group", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return joined.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Deduplicate to the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id are all retained if any of them is marked ``kept``, and all dropped
    otherwise. Rows with a null id are always retained.
    """
    groups = near_duplicate_groups(documents, minhash).where(col("doc_id").isNotNull())
    keep_flags = groups.groupBy("doc_id").agg(bool_or("kept").alias("kept"))
    duplicate_ids = broadcast_if_small(keep_flags.where("not kept").select("doc_id"))
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
