import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from quotemill.llm import queries
from quotemill.llm.components import connected_components
from quotemill.llm.simhash import build_hamming_ball_edges, find_near_duplicates
from tests.builders import make_df
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def group_by_hamming_distance(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]
    return find_reference_components(fingerprints, edges)


def brute_force_clusters(rows):
    """Return `(doc_id, fingerprint, component_id)` for each row."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_by_hamming_distance([fp for _, fp in fingerprints], 4)
    doc_ids = defaultdict(list)
    for doc_id, fp in fingerprints:
        doc_ids[components[fp]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, fp, min(doc_ids[components[fp]], default=None))
        for doc_id, fp in fingerprints
    ]


def get_component_min_ids(clustered_rows):
    """Return the minimum doc_id of each component. An ID with two texts can appear twice."""
    return [
        doc_id
        for doc_id, _, component_id in set(clustered_rows)
        if doc_id == component_id
    ]


def test_clusters_edge_cases_exact_duplicates_and_transitive_matches(spark):
    rows = make_edge_case_rows() + [(500 + n, "The same few words") for n in range(300)]
    text = generate_text(0, 600)
    for step in range(30):
        text = f"{text.split(' ', 4)[-1]} {generate_text(100 + step, 4)}"
        rows.append((step, text))
    expected = brute_force_clusters(rows)
    assert any(
        (a[1] ^ b[1]).bit_count() > 4
        for a, b in combinations(expected, 2)
        if a[2] == b[2]
    )

    result = find_near_duplicates(documents(spark, rows))
    assert collect_multiset(result, "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, to_signed_int64(fp), component_id)
        for doc_id, fp, component_id in expected
    )
    assert collect_multiset(result.filter("kept"), "doc_id") == Counter(
        zip(get_component_min_ids(expected))
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_hamming_ball_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = make_df(
        spark,
        "fingerprint BIGINT",
        [(to_signed_int64(fp),) for fp in set(fingerprints)],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_hamming_ball_edges(nodes, radius).collect()
    ]
    assert find_reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, radius
    )


def test_contraction_finds_chain_and_star_components_split_across_tasks(spark):
    edges = [*pairwise(range(200)), *((1000, 1001 + n) for n in range(200)), (-5, -6)]
    result = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges), links_per_task=150
    )
    members = defaultdict(set)
    for node, root in result.collect():
        members[root].add(node)
    assert sorted(map(sorted, members.values())) == [
        [-6, -5],
        [*range(200)],
        [*range(1000, 1201)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    result = queries.simhash_components(spark, sample_dir)
    assert collect_multiset(result, "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_clusters(rows)
    )
