import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from lacuna.llm import voronoi
from lacuna.llm.components import connected_components
from lacuna.llm.jaccard_join import (
    JaccardRule,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lacuna.llm.large_regions import RegionSplitter
from lacuna.llm.shingles import overlaps, shingle_sets
from lacuna.sources.tables import create_literal_table, table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    tokenize,
    with_words_replaced,
)
from tests.support import collect_tuples


def brute_force_groups(rows, rule: JaccardRule) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = tokenize(text)
        sets.append(
            {
                tuple(words[pos : pos + rule.width])
                for pos in range(max(len(words) - rule.width + 1, bool(words)))
            }
        )
    link_counts = [0] * len(rows)
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if sets[left] and len(sets[left] & sets[right]) >= rule.threshold * len(
            sets[left] | sets[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = groups[left] | groups[right]
            for index in merged:
                groups[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return sorted(
        zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids, link_counts),
        key=repr,
    )


def run_jaccard_join(docs_df, rule: JaccardRule) -> list[tuple]:
    groups_df = near_duplicate_groups(docs_df, rule)
    return sorted(
        collect_tuples(
            groups_df.select("doc_id", "n_shingles", "component_id", "n_links")
        ),
        key=repr,
    )


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build a corpus with an edit chain, a dense cluster, clusters sharing a passage, exact duplicates and unrelated texts."""
    rng = random.Random(1)
    texts = [random_text(1, 120)]
    for step in range(20):
        texts.append(with_words_replaced(texts[-1], [5 * step + 3]))
    texts += [
        with_words_replaced(
            random_text(2, 90), rng.sample(range(90), rng.randint(0, 3))
        )
        for _ in range(60)
    ]
    for cluster in range(8):
        base = f"{random_text(3, 100)} {random_text(30 + cluster, 60)}"
        texts += [
            with_words_replaced(base, rng.sample(range(160), rng.randint(0, 3)))
            for _ in range(8)
        ]
    texts += (
        [random_text(4, 50)] * 15
        + [random_text(4, 50).upper()]
        + [random_text(seed, rng.randint(1, 60)) for seed in range(50, 90)]
    )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "rule",
    [
        JaccardRule(),
        JaccardRule(4, 0.85, region_sets=12, common_shingles=0),
        JaccardRule(2, 0.5, region_sets=30),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, rule):
    rows = make_near_duplicate_corpus()
    assert run_jaccard_join(documents(spark, rows), rule) == brute_force_groups(
        rows, rule
    )


def test_components_are_unchanged_when_link_counting_is_disabled(spark):
    rows = make_near_duplicate_corpus()
    rule = JaccardRule(region_sets=12)
    groups_df = near_duplicate_groups(documents(spark, rows), rule, count_links=False)
    expected = [
        (doc_id, component_id, n_links > 0)
        for doc_id, _, component_id, n_links in brute_force_groups(rows, rule)
    ]
    assert collect_tuples(
        groups_df.select("doc_id", "component_id", "linked")
    ) == sorted(expected)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    original_fitting = RegionSplitter.fitting
    compared_row_counts = []

    def spy_fitting(splitter, members_df):
        compared_row_counts.append(original_fitting(splitter, members_df).count())
        return original_fitting(splitter, members_df)

    monkeypatch.setattr(RegionSplitter, "fitting", spy_fitting)
    cluster_df = documents(
        spark,
        [(doc_id, f"{random_text(1, 100)} visitor {doc_id}") for doc_id in range(1500)],
    )
    assert set(run_jaccard_join(cluster_df, JaccardRule())) == {
        (doc_id, 98, 0, 1499) for doc_id in range(1500)
    } and compared_row_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 23).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    assert run_jaccard_join(documents(spark, rows), JaccardRule(4, 0.85)) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


def test_groups_match_brute_force_on_edge_case_rows(odd_docs, any_size):
    assert run_jaccard_join(odd_docs, JaccardRule()) == brute_force_groups(
        EDGE_CASE_ROWS, JaccardRule()
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(
    spark, odd_docs, no_docs, large
):
    near_duplicate_df = (
        odd_docs.filter("doc_id = 5")
        .limit(1)
        .replace(5, 77, "doc_id")
        .replace(random_text(5, 40), random_text(5, 39))
    )
    deduped_df = drop_near_duplicates(odd_docs.union(near_duplicate_df))
    assert deduped_df.columns == odd_docs.columns
    assert collect_tuples(deduped_df.select("doc_id", "text")) == collect_tuples(
        documents(spark, set(EDGE_CASE_ROWS))
    )
    assert drop_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize(
    ("percent", "worth_splitting"), [(90, True), (85, True), (70, False)]
)
def test_partitioning_finds_all_similar_pairs_in_chain_of_overlapping_sets(
    percent, worth_splitting, monkeypatch
):
    sets = [np.arange(start, start + 40) for start in range(300)]
    threshold = Fraction(percent, 100)
    comparison_counts = []

    def spy_overlaps(region, pivots):
        comparison_counts.append(len(region) * len(pivots))
        return overlaps(region, pivots)

    monkeypatch.setattr(voronoi, "overlaps", spy_overlaps)
    gap = np.abs(np.subtract.outer(np.arange(300), np.arange(300)))
    expected = (gap > 0) & (
        (40 - gap) * threshold.denominator >= (40 + gap) * threshold.numerator
    )
    assert (voronoi.find_similar_pairs(sets, gap > 0, threshold) == expected).all()
    assert (sum(comparison_counts) < 300**2) == worth_splitting


def test_small_set_of_linked_sample_documents_is_partitioned_by_pivots(
    medium_tables, monkeypatch
):
    shingles, offsets = shingle_sets(
        pq.read_table(table_path(medium_tables, "documents"))["text"].unique(), 4
    )
    sets = np.split(shingles, offsets[1:-1])
    pivot_ratios = []
    intersection_sizes, union_sizes = overlaps(sets, np.arange(len(sets)))
    adjacency = (100 * intersection_sizes >= 85 * union_sizes) & ~np.eye(
        len(sets), dtype=bool
    )
    linked_indices = np.flatnonzero(adjacency.any(axis=0))

    def spy_overlaps(region, pivots):
        pivot_ratios.append(len(pivots) / len(region))
        return overlaps(region, pivots)

    monkeypatch.setattr(voronoi, "overlaps", spy_overlaps)
    actual = voronoi.find_similar_pairs(
        [sets[index] for index in linked_indices],
        ~np.eye(len(linked_indices), dtype=bool),
        Fraction(85, 100),
    )
    assert (actual == adjacency[np.ix_(linked_indices, linked_indices)]).all() and max(
        pivot_ratios
    ) <= 0.5


def test_long_shuffled_chain_forms_one_component(spark, tmp_path):
    nodes = random.Random(0).sample(range(64), 64)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    roots_df = connected_components(
        create_literal_table(spark, edges, "node long, parent long"), str(tmp_path)
    )
    assert collect_tuples(roots_df) == [(node, 0) for node in range(1, 64)] + [
        (101, 100)
    ]
