import re

import pytest
from pyspark.sql import functions as F

from lacuna.llm.interval_trees import sibling_digests
from lacuna.llm.manifest import Manifest, ManifestRule
from lacuna.sources.tables import create_literal_table
from tests.llm import merkle
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import final_plan, collect_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
GROUP_SIZES = {None: 3, "": 1, "de": 2, "en": 129, "fr": 16, "ﬀ": 17, "😀": 1}
ROWS = [
    (
        1_000 * group_index - 7 * row_index,
        None if row_index % 5 else "wëb",
        lang,
        row_index,
        "é" * row_index,
    )
    for group_index, (lang, size) in enumerate(GROUP_SIZES.items())
    for row_index in range(size)
]


def collect_proofs(proofs_df) -> list[tuple]:
    flattened_df = proofs_df.select(
        "doc_id", "leaf", "subroot", "root", sibling_digests(F.col("path"))
    )
    return sorted(map(tuple, flattened_df.collect()), key=str)


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    return Manifest.build(
        create_literal_table(spark, ROWS, SCHEMA),
        str(tmp_path_factory.mktemp("manifest")),
    )


def test_loaded_manifest_proofs_match_reference_without_python_udfs_or_cross_joins(
    spark, manifest
):
    proofs_df = Manifest.load(spark, manifest.folder).proofs()
    assert collect_proofs(proofs_df) == sorted(merkle.proofs(ROWS), key=str)
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow", final_plan(proofs_df)
    )


def test_proofs_match_reference_with_higher_fan_out_and_multiple_tiers(spark, tmp_path):
    built_manifest = Manifest.build(
        create_literal_table(spark, ROWS, SCHEMA),
        str(tmp_path),
        ManifestRule(fan_out=3, tier_levels=1),
    )
    assert collect_proofs(built_manifest.proofs()) == sorted(
        merkle.proofs(ROWS, fan_out=3), key=str
    )


def test_verification_fails_only_for_changed_missing_and_unknown_rows(spark, manifest):
    changed, moved, missing, *unchanged = ROWS
    tampered_rows = [
        (*changed[:4], None),
        (*moved[:2], "en", *moved[3:]),
        (-99, "new", "en", 0, ""),
        *unchanged,
    ]
    results = manifest.verify(
        create_literal_table(spark, tampered_rows, SCHEMA)
    ).collect()
    failures = {
        row.doc_id: (row.leaf is not None, row.folded_root is not None)
        for row in results
        if not row.verified
    }
    assert failures == {
        changed[0]: (True, True),
        moved[0]: (True, True),
        missing[0]: (True, False),
        -99: (False, False),
    }
    assert len(results) == len(ROWS) + 1


def test_edge_case_and_duplicate_rows_verify_as_separate_leaves(spark, tmp_path, large):
    rows = [(doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (None, None, None, None, None)
    ] * 150
    docs_df = with_conflicting_columns(create_literal_table(spark, rows, SCHEMA))
    results_df = Manifest.build(docs_df, str(tmp_path)).verify(docs_df.repartition(5))
    assert collect_proofs(results_df.filter("verified")) == sorted(
        merkle.proofs(rows), key=str
    )


@pytest.mark.parametrize("rows", [[], ROWS[:1]], ids=["empty", "lone"])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(
    spark, tmp_path, rows
):
    docs_df = create_literal_table(spark, rows, SCHEMA)
    built_manifest = Manifest.build(docs_df, str(tmp_path))
    assert built_manifest.root == (merkle.hash_leaf(rows[0]) if rows else None)
    assert collect_tuples(
        built_manifest.verify(docs_df).select("path", "verified")
    ) == [([], True)] * len(rows)


def test_build_rejects_existing_manifest_and_load_rejects_incomplete_manifest(
    spark, manifest, tmp_path
):
    with pytest.raises(FileExistsError):
        Manifest.build(create_literal_table(spark, ROWS, SCHEMA), manifest.folder)
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))
