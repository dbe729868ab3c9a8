from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from lacuna.llm import queries_sql
from lacuna.llm.revisions import compare_revisions, with_next_text
from lacuna.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS


def test_with_next_text_matches_reference_sql(spark, medium_tables, large):
    paired_df = with_next_text(read_table(spark, medium_tables, "documents"))
    assert_same_rows(
        paired_df.toArrow(), run_sql(queries_sql.NEXT_TEXTS, medium_tables)
    )


def test_each_edge_case_row_is_used_as_next_text_exactly_once(odd_docs):
    rows = compare_revisions(odd_docs, lambda _, next_text: next_text).collect()
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert Counter((row.doc_id, row.n_chars) for row in rows) == Counter(
        (doc_id, len(text)) for doc_id, text in texts
    )
    assert sorted(row.edited_sha256 for row in rows) == sorted(
        sha256(text.encode()).hexdigest() for _, text in texts
    )
    assert all(
        row.near_edited == row.near_next and 0 <= row.near_next <= 1 for row in rows
    )
    assert sorted(
        row.fingerprint == row.edited_fingerprint for row in rows if row.doc_id == 5
    ) == [False, True]


def test_empty_input_returns_no_rows(no_docs):
    assert compare_revisions(no_docs, F.concat).count() == 0
