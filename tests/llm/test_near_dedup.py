"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import near_dedup, queries, queries_sql, superminhash
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicates,
)
from shelfcast.llm.superminhash import compute_signatures
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df


def shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_texts():
    rng = random.Random(4)
    original, sliding_source, shared_prefix, boundary_case = (
        words(rng, count) for count in (120, 400, 60, 104)
    )
    texts = [original, boundary_case, boundary_case[:84], boundary_case[21:]]
    for _ in range(260):
        edited = list(original)
        for pos in rng.sample(range(120), rng.randint(1, 3)):
            edited[pos] = words(rng, 1)[0]
        texts.append(edited)
    texts += [sliding_source[start : start + 100] for start in range(0, 300, 9)]
    texts += [shared_prefix + words(rng, rng.randint(4, 16)) for _ in range(60)]
    texts = (
        [" ".join(text) for text in texts]
        + ["Crowd of COPIES", "crowd\tof\ncopies"] * 150
        + ["É", "é"]
    )
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_query_matches_sql(spark, larger_folder):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, larger_folder)
    assert_same_rows(queries.near_duplicate_groups(spark, larger_folder), expected)


def test_groups_match_brute_force_with_small_blocks(
    spark, too_large_to_broadcast, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_OPEN_BLOCK_FACTOR", 1)
    texts = generate_texts()
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    expected = find_connected_components(range(len(sets)), edges)
    actual = near_duplicates(
        documents(spark, texts), SimilaritySettings(block_size=16)
    ).collect()
    assert sorted(actual) == [
        (doc_id, len(sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in sorted(expected.items())
    ]


def check_template_page_groups(spark, monkeypatch, n_pages):
    """Check the grouping of ``n_pages`` pages built from one template and return the shingle set count per tile."""
    template = words(random.Random(8), 300)
    slot_values = np.random.default_rng(8).integers(0, 6, (n_pages, 12))
    texts = [
        " ".join(
            f"{word}{page_values[pos // 25]}" if pos % 25 == 12 else word
            for pos, word in enumerate(template)
        )
        for page_values in slot_values
    ]
    # Each slot appears in five of the 296 shingles, so two pages are near-duplicates if at most four slots differ.
    edges = np.argwhere((slot_values[:, None] != slot_values).sum(axis=2) <= 4).tolist()
    tile_sizes = Counter()
    original_verify = near_dedup._verify

    def count_and_verify(tile_assignments, *args):
        tile_sizes.update(tile_assignments.select("tile").collect())
        return original_verify(tile_assignments, *args)

    with monkeypatch.context() as patch:
        patch.setattr(near_dedup, "_verify", count_and_verify)
        actual = near_duplicates(
            documents(spark, texts), SimilaritySettings(threshold=0.85)
        ).select("doc_id", "component_id")
    assert len(edges) > n_pages + 100 and dict(
        actual.collect()
    ) == find_connected_components(range(n_pages), edges)
    return list(tile_sizes.values())


def test_replication_is_bounded_for_a_single_skewed_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_OPEN_BLOCKS", 1)
    assert sum(check_template_page_groups(spark, monkeypatch, 1500)) < 4 * 1500


def test_skewed_input_is_spread_across_tiles_with_linear_replication(
    spark, monkeypatch
):
    small, large = (
        check_template_page_groups(spark, monkeypatch, n_pages)
        for n_pages in (1500, 3000)
    )
    assert sum(large) < 2.2 * sum(small) and max(large) < 0.4 * 3000


def test_dedup_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "Same"),
        (None, "other"),
        (None, "other"),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(1, "same"), (None, "other"), (2, None), (2, None)]
    )


def test_handles_empty_input(spark):
    assert near_duplicates(make_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_components_of_chain_and_star_graphs_exceeding_task_limit(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1300)]
        + [(-1, -2)] * 2
    )
    actual = dict(
        connected_components(
            make_df(spark, edges, "a BIGINT, b BIGINT"), links_per_task=100
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert (
        len(set(actual.values()))
        == len({(actual[node], expected[node]) for node in expected})
        == 3
    )


def test_early_stopping_preserves_signatures():
    elements = np.random.default_rng(0).integers(0, 2**63, 700).astype(np.uint64)
    element_signatures = compute_signatures(np.split(elements, 700))
    assert (
        np.sort(element_signatures >> superminhash._FRACTION_BITS) == np.arange(256)
    ).all()
    set_signatures = compute_signatures([elements, elements[:9], elements[:0]])
    np.testing.assert_array_equal(
        set_signatures[:2],
        [element_signatures.min(axis=0), element_signatures[:9].min(axis=0)],
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**63, (600, 100)).astype(np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :75]))
        == compute_signatures(list(unions[:, 25:]))
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 256
