import random
from itertools import combinations

import numpy as np
import pytest

from lacuna.llm import candidate_groups
from lacuna.llm.min_max_dedup import min_max_dedup, min_max_groups
from lacuna.llm.min_max_hashing import MinMaxRule, band_keys, compute_signatures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    tokenize,
    with_words_replaced,
)
from tests.support import collect_tuples


def compare_all_pairs(texts: dict, rule: MinMaxRule) -> list[tuple]:
    words = {doc_id: tokenize(text) for doc_id, text in texts.items()}
    starts = {
        doc_id: range(max(len(doc_words) - rule.width + 1, bool(doc_words)))
        for doc_id, doc_words in words.items()
    }
    shingles = {
        doc_id: {tuple(words[doc_id][pos : pos + rule.width]) for pos in starts[doc_id]}
        for doc_id in texts
    }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and len(
            shingles[left] & shingles[right]
        ) >= rule.threshold * len(shingles[left] | shingles[right]):
            min_id, max_id = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in sorted(texts)
    ]


def run_min_max_groups(spark, texts: dict, rule: MinMaxRule) -> list[tuple]:
    return collect_tuples(
        min_max_groups(documents(spark, texts.items()), rule).select(
            "doc_id", "n_shingles", "component_id"
        )
    )


def make_overlapping_sets(
    n_pairs: int, set_size: int, n_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and offsets of random sets, where sets ``2i`` and ``2i + 1`` share ``n_shared`` elements."""
    values = np.random.default_rng(1).integers(0, 1 << 62, (n_pairs, 2, set_size))
    values[:, 1, :n_shared] = values[:, 0, :n_shared]
    return values.ravel(), set_size * np.arange(2 * n_pairs + 1)


def test_signatures_are_unbiased_with_lower_variance_than_same_size_minhash():
    signatures = compute_signatures(
        *make_overlapping_sets(20_000, 3, 2), permutations=16
    )
    matches = signatures[::2] == signatures[1::2]
    min_max_estimates = matches[:, :8].mean(axis=(1, 2))
    minhash_estimates = matches[:, :, 0].mean(axis=1)
    assert min_max_estimates.mean() == pytest.approx(
        0.5, abs=0.005
    ) and minhash_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert min_max_estimates.var() / minhash_estimates.var() == pytest.approx(
        2 / 3, abs=0.05
    )


def test_lsh_false_negative_rate_at_threshold_respects_configured_limit():
    keys = band_keys(
        *make_overlapping_sets(20_000, 90, 80),
        MinMaxRule(similarity=0.8, miss_chance=0.01),
    )
    assert 0.003 < (keys[::2] != keys[1::2]).all(axis=1).mean() < 0.011


@pytest.mark.parametrize("block_sets", [1024, 8], ids=["whole", "crowded"])
def test_components_match_brute_force(spark, block_sets, monkeypatch):
    monkeypatch.setattr(candidate_groups, "ANCHORS", 1)
    rng, texts = random.Random(3), []
    for seed, n_copies in enumerate([2, 3, 70]):
        edits = [rng.sample(range(130), rng.randint(1, 3)) for _ in range(n_copies)]
        texts += [
            with_words_replaced(random_text(seed, 130), positions, rng.choice("xyz"))
            for positions in edits
        ]
    texts += [
        " ".join(random_text(9, 400).split()[start : start + 100])
        for start in range(0, 150, 6)
    ]
    texts += [
        texts[0],
        texts[0].upper(),
        "Two words",
        "two\tWORDS",
        "two words more",
        "",
        None,
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    rule = MinMaxRule(similarity=0.85, block_sets=block_sets)
    assert run_min_max_groups(spark, texts, rule) == compare_all_pairs(texts, rule)


def test_links_pair_at_threshold_but_not_below(spark):
    texts = {
        1: random_text(1, 24),
        2: random_text(1, 21),
        3: random_text(3, 24),
        4: random_text(3, 20),
    }
    assert run_min_max_groups(spark, texts, MinMaxRule(similarity=0.85)) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
    ]


def test_documents_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    original_grid_blocks = candidate_groups._grid_blocks
    member_counts = []

    def spy_grid_blocks(members_df, *args):
        member_counts.append(members_df.count())
        return original_grid_blocks(members_df, *args)

    monkeypatch.setattr(candidate_groups, "_grid_blocks", spy_grid_blocks)
    texts = {
        doc_id: f"{random_text(-1, 100)} {random_text(doc_id + 2, 30)}"
        for doc_id in range(300)
    }
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in run_min_max_groups(
            spark, texts, MinMaxRule(block_sets=32)
        )
    )
    assert member_counts == [0]


def test_dedup_of_edge_case_rows_drops_only_duplicates_and_preserves_columns(
    spark, odd_docs, large
):
    deduped_df = min_max_dedup(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_tuples(deduped_df.select("doc_id", "text")) == collect_tuples(
        documents(spark, set(EDGE_CASE_ROWS))
    )


def test_empty_input_returns_no_rows(no_docs):
    assert min_max_groups(no_docs).count() == 0


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        MinMaxRule(similarity=0)
