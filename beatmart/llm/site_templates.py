"""Extract the main text of web pages by removing site-wide boilerplate.

Each page is parsed once. Only the hashes of its element subtrees are shuffled and counted per
host; recurring subtrees form the site template, and their blocks are removed. Non-article content
that varies between pages, such as comments, can only be detected from its markup and is handled
by ``html_blocks``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from beatmart.functions.rates import total
from beatmart.llm.html_blocks import ParsedPage
from beatmart.llm.texts import iter_text_slices, text_or_empty
from beatmart.llm.url_filter import url_host
from beatmart.operators.joins import broadcast_if_small, lookup, materialize_for_shuffle
from beatmart.session import ship_module_by_value
from beatmart.storage.scratch import materialize, materialize_as_table

ship_module_by_value(__name__)

MIN_PAGES = 3
# Articles quote each other and share stock sentences, so the article body has higher thresholds.
MIN_PAGES_IN_ARTICLE = 5
MIN_SHARE_IN_ARTICLE = 0.6
# Caps the broadcasts of large hosts and their templates, which contain only 64-bit hashes.
MAX_BROADCAST_SUBTREES = 1_000_000

_PARSED_PAGE_SCHEMA = "blocks array<string>, subtrees array<struct<hash: long, first: int, end: int, core: boolean>>"


def _parse_html(html: bytes) -> dict:
    page = ParsedPage(html.decode(errors="replace"))
    subtrees = [
        (digest, start, end, start < page.core.stop and page.core.start < end)
        for digest, start, end in page.subtrees
    ]
    return {"blocks": page.blocks, "subtrees": subtrees}


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into blocks and subtrees, assign unique row IDs and materialize the result."""
    schema = StructType.fromDDL(_PARSED_PAGE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(htmls: pa.Array) -> pa.Array:
        batches = iter_text_slices(html.as_py() for html in htmls)
        chunks = [pa.array(map(_parse_html, batch), arrow_type) for batch in batches]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    parsed = pages.select(
        "page_id", "url", parse(text_or_empty("html").cast("binary")).alias("parsed")
    ).select("page_id", "url", "parsed.*")
    host = url_host(col("url").cast("string"))
    key_columns = {
        "page": monotonically_increasing_id(),
        "host": when(host != "", xxhash64(host)),
        "content": xxhash64("blocks"),
    }
    return materialize_as_table(parsed.withColumns(key_columns), compression="zstd")


def _find_templates(
    parsed: DataFrame, min_pages: int, article_thresholds: tuple[int, float]
) -> DataFrame:
    """Find recurring subtrees per host; ``everywhere`` flags those also removed from articles."""
    with_host = parsed.where(col("host").isNotNull())
    subtrees = with_host.select(
        "host", "content", explode("subtrees.hash").alias("hash")
    )
    # Count duplicate pages once so that their article is not mistaken for a template.
    page_count = count_distinct("content")
    row_count = count("*")
    recurring = subtrees.groupBy("host", "hash").agg(
        page_count.alias("pages"), row_count.alias("rows")
    )
    recurring = recurring.where(col("pages") >= min_pages)
    site_stats = with_host.groupBy("host").agg(
        page_count.alias("site_pages"), row_count.alias("site_rows")
    )
    recurring = lookup(
        recurring,
        materialize_for_shuffle(site_stats),
        ["host"],
        "site_rows",
        null_matches=False,
    )

    min_count, min_share = article_thresholds
    remove_everywhere = col("pages") >= greatest(
        lit(min_count), min_share * col("site_pages")
    )
    return materialize_as_table(
        recurring.withColumn("everywhere", remove_everywhere).drop("pages")
    )


def _select_broadcast_hosts(templates: DataFrame, max_subtrees: int) -> DataFrame:
    """Select hosts with many pages per template subtree, up to ``max_subtrees`` subtrees in total.

    Each host's share of ``max_subtrees`` is proportional to its page count.
    """
    hosts = templates.groupBy("host", "site_pages").count()
    budget_per_page = max_subtrees / max(hosts.agg(total("site_pages")).first()[0], 1)
    return materialize(
        hosts.where(col("count") <= budget_per_page * col("site_pages")).select("host")
    )


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, keys) < np.searchsorted(
        sorted_keys, keys, "right"
    )


def _mark_deleted_by_broadcast(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's ``deleted`` block positions by broadcasting the templates."""
    key = col("host").bitwiseXOR(col("hash"))
    keys, remove_everywhere = map(
        np.asarray, templates.select(key, "everywhere").toArrow().columns
    )
    broadcast_keys = parsed.sparkSession.sparkContext.broadcast(
        (np.sort(keys[remove_everywhere]), np.sort(keys))
    )

    @arrow_udf("array<int>")
    def find_template_blocks(
        hosts: pa.Array, subtrees: pa.Array, block_counts: pa.Array
    ) -> pa.Array:
        page_indices = np.repeat(np.arange(len(hosts)), subtrees.value_lengths())
        digest, start, end, overlaps_article = map(
            np.asarray, subtrees.flatten().flatten()
        )
        subtree_keys = hosts.to_numpy()[page_indices] ^ digest
        is_template = np.where(
            overlaps_article,
            *(
                _isin_sorted(subtree_keys, sorted_keys)
                for sorted_keys in broadcast_keys.value
            ),
        )
        # Over the flattened blocks, a cumulative sum counts the template subtrees covering each.
        page_offsets = np.cumsum([0, *block_counts.to_pylist()])
        start_counts, end_counts = (
            np.bincount(
                (page_offsets[page_indices] + bound)[is_template],
                minlength=page_offsets[-1] + 1,
            )
            for bound in (start, end)
        )
        deleted_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
        offsets = np.searchsorted(deleted_indices, page_offsets).astype(np.int32)
        positions = deleted_indices - np.repeat(page_offsets[:-1], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, positions.astype(np.int32))

    return parsed.withColumn(
        "deleted", find_template_blocks("host", "subtrees", size("blocks"))
    )


def _mark_deleted_by_join(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's ``deleted`` block positions using a join, for any number of templates."""
    subtrees = parsed.where(col("host").isNotNull()).select(
        "page", "host", inline("subtrees")
    )
    matched = lookup(subtrees, templates, ["host", "hash"], "rows", null_matches=False)
    positions = explode(sequence("first", col("end") - 1)).alias("position")
    deleted = matched.where(col("everywhere") | ~col("core")).select("page", positions)
    by_page = deleted.groupBy("page").agg(collect_set("position").alias("deleted"))
    return parsed.join(broadcast_if_small(by_page), "page", "left")


def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_pages_in_article: int = MIN_PAGES_IN_ARTICLE,
    min_share_in_article: float = MIN_SHARE_IN_ARTICLE,
    max_broadcast: int = MAX_BROADCAST_SUBTREES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_template_blocks`` for each row.

    A subtree is removed if it occurs on at least ``min_pages`` distinct pages of its host. If it
    overlaps the article body, it must also occur on ``min_pages_in_article`` pages and on
    ``min_share_in_article`` of the host's pages. Blocks are joined with newlines, with character
    references decoded and whitespace collapsed.

    Up to ``max_broadcast`` subtrees of large hosts are broadcast to avoid shuffling their pages.
    Pages of all other hosts are joined with their templates, which gives the same result.

    Null or empty ``html`` yields an empty string. Pages without a host have no template. Duplicate
    rows are all returned but counted once. Other columns are not read.
    """
    parsed = _parse_pages(pages)
    templates = _find_templates(
        parsed, min_pages, (min_pages_in_article, min_share_in_article)
    )
    large_hosts = broadcast(_select_broadcast_hosts(templates, max_broadcast))
    broadcast_inputs = (
        df.join(large_hosts, "host", "left_semi") for df in (parsed, templates)
    )
    join_inputs = (
        df.join(large_hosts, "host", "left_anti") for df in (parsed, templates)
    )
    marked = _mark_deleted_by_broadcast(*broadcast_inputs).unionByName(
        _mark_deleted_by_join(*join_inputs)
    )

    deleted = coalesce("deleted", array())
    retained = array_except(transform("blocks", lambda _, position: position), deleted)
    text = array_join(
        transform(retained, lambda position: col("blocks")[position]), "\n"
    )
    return marked.select(
        "page_id",
        "url",
        text.alias("text"),
        size(deleted).cast("long").alias("n_template_blocks"),
    )
