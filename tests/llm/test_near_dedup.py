import random
from itertools import combinations

import numpy as np

from beatmart.llm import queries
from beatmart.llm.minhash import MinHash
from beatmart.llm.near_dedup import near_duplicate_groups
from beatmart.llm.stars import star_components
from beatmart.operators.columns import literal_frame
from tests.llm.corpus import mutate_text, make_documents_df, generate_text, read_texts
from tests.support import assert_same_rows


def reference_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(documents, shingle_size: int) -> list[tuple]:
    def get_shingles(text: str) -> set:
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {b" ".join(words[i : i + shingle_size]) for i in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in documents]
    roots = reference_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def test_duplicate_groups_match_brute_force(setting):
    assert_same_rows(
        queries.near_duplicates(*setting),
        brute_force_near_dedup(read_texts(setting[1]), 2),
    )


def test_tiling_large_buckets_loses_no_matches(spark):
    """Use texts whose pairwise similarities fall just above or just below the threshold."""
    original = generate_text(5, 200)
    variants = [mutate_text(original, 3, seed) for seed in range(60)]
    texts = [
        *variants,
        *(
            mutate_text(text, 4 + n % 2, n + 100)
            for n, text in enumerate(variants[20:])
        ),
    ]
    texts += [generate_text(6, 200)] * 30 + [
        mutate_text(generate_text(6, 200), 1, seed) for seed in range(30)
    ]
    expected = brute_force_near_dedup(enumerate(texts), 5)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100
    actual = near_duplicate_groups(
        make_documents_df(spark, texts), MinHash(bands=12, rows=1), 12_000
    )
    assert_same_rows(actual, expected)


def test_similar_bucket_members_are_grouped_when_neither_matches_pivot(spark):
    minhash = MinHash(shingle_words=1, bands=1, rows=1)
    words = [f"w{n}" for n in range(20)]
    signatures = minhash.sketch([text.encode() for text in [" ".join(words), *words]])[
        "signature"
    ]
    min_hash_word = words.pop(signatures[1:].index(signatures[0]))
    texts = [
        min_hash_word,
        " ".join([min_hash_word, *words]),
        " ".join([min_hash_word, *words[1:]]),
    ]
    actual = near_duplicate_groups(make_documents_df(spark, texts), minhash)
    assert_same_rows(actual.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 1)])


def test_similarity_threshold_is_inclusive():
    texts = [b"a b c d e", b"A B C D", b"a b c x"]
    assert list(MinHash(shingle_words=1).confirmed(np.arange(3), texts)) == [(0, 1)]


def test_sets_at_threshold_share_lsh_band_and_pass_verification():
    minhash = MinHash(shingle_words=1)
    jaccard_estimates = []
    for seed in range(500):
        words = [b"%d-%d" % (seed, n) for n in range(50)]
        signatures = minhash.sketch([b" ".join(words[5:]), b" ".join(words[:-5])])[
            "signature"
        ]
        assert minhash.plausible(np.arange(2), signatures).all()
        matches = np.equal(
            *(np.frombuffer(signature, "<u2") for signature in signatures)
        )
        assert matches.reshape(minhash.bands, minhash.rows).all(axis=1).any()
        jaccard_estimates.append(matches.mean())
    assert (
        abs(np.mean(jaccard_estimates) - 0.8) < 0.005
        and np.std(jaccard_estimates) < 0.036
    )


def test_star_components_handles_chains_hubs_self_loops_and_duplicate_edges(
    shuffling_spark,
):
    chain = random.Random(3).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 160)),
        (300, 301),
    ] * 2
    edges_df = literal_frame(
        shuffling_spark, [*edges, (7, None), (400, 400)], "x long, y long"
    )
    expected = [
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(star_components(edges_df), expected)
