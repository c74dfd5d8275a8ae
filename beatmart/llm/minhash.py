"""Shingling, MinHash signatures and pairwise document comparison within a bounded-size tile."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate

import numpy as np

from beatmart.llm.texts import Words, mix64, iter_text_slices
from beatmart.session import ship_module_by_value

ship_module_by_value(__name__)

SIGNATURE_DTYPE = np.dtype("<u2")
# Maximum probability that a pair exactly at the similarity threshold fails the signature check.
_FALSE_NEGATIVE_RATE = 1e-7
_CELLS_PER_BLOCK = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``percent``%.

    With the default LSH ``bands`` and ``rows``, the probability that two sets share no band is
    about 3e-6 at exactly 80% similarity and 7e-9 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles, with A-Z lowercased, as sorted 64-bit hashes."""
        words = Words([text.lower() for text in texts])
        window_starts, hashes = words.windows(self.shingle_words, short_texts=True)
        bounds = np.searchsorted(words.owners[window_starts], np.arange(1, len(texts)))
        sorted_shingles = map(np.sort, np.split(hashes, bounds))
        return [
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
            for shingles in sorted_shingles
        ]

    def sketch(self, texts: Sequence[bytes]) -> dict[str, list]:
        """Compute each text's shingle count, shingle set digest and MinHash signature.

        The hash functions are ``a * x + b`` modulo 2**32 with odd ``a``. The signature stores the
        low 16 bits of each function's minimum.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets).astype(np.uint32)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        permuted = np.empty_like(hashes)
        minhashes = np.empty((len(self._functions), len(offsets)), np.uint32)
        for (multiplier, increment), minhash_row in zip(self._functions, minhashes):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, offsets, out=minhash_row)
        signatures = np.zeros((len(texts), len(minhashes)), SIGNATURE_DTYPE)
        signatures[sizes > 0] = minhashes.T
        return {
            "n_shingles": sizes,
            "set_key": [sha256(shingles).digest()[:16] for shingles in sets],
            "signature": [signature.tobytes() for signature in signatures],
        }

    @cached_property
    def _functions(self) -> list[tuple[np.uint32, np.uint32]]:
        random_bits = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        return list(
            zip(
                random_bits.astype(np.uint32) | 1, (random_bits >> 32).astype(np.uint32)
            )
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions, set to make false negatives negligible."""
        n, p = self.bands * self.rows, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))

    def plausible(
        self, component_ids: np.ndarray, signatures: Sequence[bytes]
    ) -> np.ndarray:
        """Return a mask of the signatures that have a candidate match in another component."""
        minhashes = np.frombuffer(b"".join(signatures), SIGNATURE_DTYPE).reshape(
            len(component_ids), -1
        )
        is_candidate = np.zeros(len(component_ids), bool)
        query_indices = _members_outside_largest_part(component_ids)
        batch_size = _CELLS_PER_BLOCK // minhashes.size + 1
        for batch in (
            query_indices[start : start + batch_size]
            for start in range(0, len(query_indices), batch_size)
        ):
            match_counts = (minhashes[batch, None] == minhashes).sum(
                axis=2, dtype=np.uint16
            )
            is_match = (match_counts >= self.least_agreement) & (
                component_ids[batch, None] != component_ids
            )
            is_candidate[batch] |= is_match.any(axis=1)
            is_candidate |= is_match.any(axis=0)
        return is_candidate

    def confirmed(
        self, component_ids: np.ndarray, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Verify matches by exact Jaccard similarity and return star edges connecting each cluster."""
        sets = [
            shingles
            for batch in iter_text_slices(texts)
            for shingles in self.shingle_sets(batch)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        query_indices = _members_outside_largest_part(component_ids)
        intersections = _count_intersections(sets, query_indices)
        adjacency = np.zeros((len(sets), len(sets)), bool)
        adjacency[query_indices] = 100 * intersections >= self.percent * (
            sizes[query_indices, None] + sizes - intersections
        )
        return _spanning_star_edges(adjacency | adjacency.T)


def _members_outside_largest_part(component_ids: np.ndarray) -> np.ndarray:
    """Return the indices outside the largest component. Every cross-component pair includes one."""
    unique_ids, counts = np.unique(component_ids, return_counts=True)
    return np.flatnonzero(component_ids != unique_ids[counts.argmax()])


def _count_intersections(
    sets: Sequence[np.ndarray], query_indices: np.ndarray
) -> np.ndarray:
    """Count the shingles each query set shares with every set, using blocked matrix multiplication."""
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    equals_previous = np.concatenate(
        [[False], np.diff(all_shingles[order]) == 0, [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((len(query_indices), len(sets)), np.int64)
    block_width = _CELLS_PER_BLOCK // len(sets) + 1
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, block_width):
        cells = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        block[set_indices[cells], columns[cells] - start] = 1
        intersections += (block[query_indices] @ block.T).astype(np.int64)
    return intersections


def _spanning_star_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield an edge from the lowest-index node of each connected component to its other nodes."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            unvisited[frontier] = False
            yield from ((root, node) for node in frontier)
