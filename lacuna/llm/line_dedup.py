"""Remove lines that are exact or near duplicates of an earlier line.

Exact duplicates are detected by hash. Other pairs become candidates if one line contains a segment of the other, and
are then verified by edit distance. Corpus statistics select one of two equivalent plans: :mod:`.line_bands` shuffles
whole lines, while :mod:`.line_segments` joins on segment hashes so that only the candidates' text is fetched for
:mod:`.line_groups` to verify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import (
    DOCUMENT_KEY,
    join_with_prefilter,
    document_key,
    prepare_for_python,
    text_or_empty,
    join_document_results,
)
from lacuna.llm.line_bands import LengthBands
from lacuna.llm.line_groups import LINE_KEY, find_earliest_matches
from lacuna.llm.line_segments import LineRule, line_key, build_segment_groups
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import stage
from lacuna.sources.workspace import release_shuffles, scratch_folder


def find_duplicate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the zero-based ``line_no`` of each line that matches an earlier one.

    ``source``, a struct of the same three fields, identifies the earliest match, and ``distance`` is the edit distance
    to it. Lines are ordered by these fields, null ids first, so a line can duplicate another in the same document.
    Blank lines never match, so null and empty texts produce no rows. Texts and lines are never truncated. Duplicate
    input rows are treated as one document.
    """
    texts = prepare_for_python(docs.select(*document_key(), text_or_empty()))
    with scratch_folder(docs.sparkSession, "lines") as scratch:
        occurrences = stage(_explode_lines(texts).drop("line"), within=scratch)
        line_counts = occurrences.groupBy(*LINE_KEY).agg(
            F.min("place").alias("source"), F.count("*").alias("copies")
        )
        exact_matches = line_counts.filter("copies > 1").select(
            *LINE_KEY, "source", F.lit(0).alias("distance")
        )
        exact_matches = stage(exact_matches, within=scratch)
        bands = LengthBands.measure(occurrences, exact_matches, rule, scratch)
        if bands.most_copies() <= rule.max_copies:
            matches = exact_matches.unionByName(bands.matches(_explode_lines(texts)))
        else:
            matches = exact_matches.unionByName(
                _matches_by_postings(texts, occurrences, rule, scratch)
            )
        earliest_matches = matches.groupBy(*LINE_KEY).agg(
            F.min(F.struct("source", "distance")).alias("match")
        )
        matched = Lookup(stage(earliest_matches, within=scratch)).attach_to(
            occurrences, LINE_KEY, "inner"
        )
        return stage(
            matched.filter(F.col("match.source") < F.col("place"))
            .select("place.*", "match.*")
            .distinct()
        )


def dedup_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove the lines reported by :func:`find_duplicate_lines`, keeping every row.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, the line numbers in ``removed_lines`` and the
    ``source_doc_ids`` they duplicate. Texts with no removed lines, including nulls, are returned unchanged.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), rule)
    return cleaned.select(
        "doc_id", "text", "n_lines", "removed_lines", "source_doc_ids"
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineRule = LineRule(), length_column: str | None = None
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, preserving all input columns.

    Rows left with no non-blank lines by the removal are dropped. If ``length_column`` exists in the table, it is set to
    the new length in code points wherever the text changes.
    """
    is_unchanged = F.size("removed_lines") == 0
    retained_docs = _clean_documents(docs, rule).filter(
        is_unchanged | (F.size("removed_lines") < F.col("n_filled"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if length_column in docs.columns:
        length = F.when(is_unchanged, F.col("row")[length_column]).otherwise(
            F.length("text")
        )
        row = row.withField(length_column, length)
    return retained_docs.select(row.alias("row")).select("row.*")


def _clean_documents(docs: DataFrame, rule: LineRule) -> DataFrame:
    duplicates_by_doc = find_duplicate_lines(docs, rule).groupBy(*DOCUMENT_KEY)
    array_columns = {"removed_lines": "line_no", "source_doc_ids": "source.doc_id"}
    removals = stage(
        duplicates_by_doc.agg(
            *(
                F.sort_array(F.collect_set(column)).alias(name)
                for name, column in array_columns.items()
            )
        )
    )
    rows = join_document_results(docs, removals).withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )
    rows = rows.withColumn("lines", F.split(F.col("row.text").cast("string"), "\n"))
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.get("lines", line_no)),
        "\n",
    )
    return rows.withColumns(
        {
            "text": F.when(F.size("removed_lines") > 0, cleaned_text).otherwise(
                F.col("row.text")
            ),
            "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
            "n_filled": F.size(F.filter("lines", _is_non_blank)),
        }
    )


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f")) != ""


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(_is_non_blank(F.col("line"))).select(
        *_line_metadata_columns(), "line"
    )


def _line_metadata_columns() -> list[Column]:
    return [
        F.xxhash64("line").alias("line_hash"),
        F.crc32("line").alias("line_crc32"),
        F.struct(*DOCUMENT_KEY, "line_no").alias("place"),
        F.length("line").cast("long").alias("chars"),
        F.octet_length("line").alias("bytes"),
    ]


def _matches_by_postings(
    texts: DataFrame, occurrences: DataFrame, rule: LineRule, scratch: str
) -> DataFrame:
    """Match distinct lines to the first occurrences of earlier near-duplicates, always including the earliest."""
    groups = build_segment_groups(
        _explode_lines(texts), occurrences.select("chars"), rule, scratch
    )
    candidate_keys = stage(groups.select("line_key").distinct(), within=scratch)
    candidate_occurrences = join_with_prefilter(
        occurrences.select("*", line_key()), candidate_keys, ["line_key"], "inner"
    )
    first_occurrences = candidate_occurrences.groupBy("line_key", *LINE_KEY).agg(
        F.min("place").alias("place")
    )
    members = first_occurrences.join(groups, "line_key").select("place.*", "group")
    with scratch_folder(texts.sparkSession, "candidates") as candidates_dir:
        candidate_lines = stage(
            _fetch_line_text(texts, members, candidates_dir), within=candidates_dir
        )
        release_shuffles(texts.sparkSession)
        matches = stage(
            find_earliest_matches(candidate_lines, rule, candidates_dir).drop("group"),
            within=scratch,
        )
    release_shuffles(texts.sparkSession)
    return matches


def _fetch_line_text(texts: DataFrame, members: DataFrame, scratch: str) -> DataFrame:
    """Fetch the ``line`` text of each group member, re-splitting only the documents that contain one."""

    def build_member_struct(line_no: Column, group: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            group.alias("group"),
            F.get("lines", line_no).alias("line"),
        )

    members_by_doc = members.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line_no", "group")).alias("wanted")
    )
    requested_lines = stage(
        members_by_doc.selectExpr(
            *DOCUMENT_KEY, "wanted.line_no numbers", "wanted.group groups"
        ),
        within=scratch,
    )
    matched_docs = join_with_prefilter(
        texts, requested_lines, DOCUMENT_KEY, "inner"
    ).withColumn("lines", F.split("text", "\n"))
    lines = matched_docs.select(
        *DOCUMENT_KEY, F.inline(F.zip_with("numbers", "groups", build_member_struct))
    )
    ids_are_unique = texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (lines if ids_are_unique else lines.distinct()).select(
        "group", *_line_metadata_columns(), "line"
    )
