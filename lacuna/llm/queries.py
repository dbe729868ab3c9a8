"""Named queries ``(spark, folder) -> DataFrame`` that apply the corpus operators to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.best_fit_packing import read_packed, write_packed
from lacuna.llm.byte_tokenizers import ByteTokenizer
from lacuna.llm.corpus import DOCUMENT_KEY, in_fold
from lacuna.llm.decontamination import find_overlaps
from lacuna.llm.harmonic_packing import pack_harmonic
from lacuna.llm.interval_trees import hash_of, sibling_digests
from lacuna.llm.jaccard_join import JaccardRule, near_duplicate_groups
from lacuna.llm.language_model import attention_scores
from lacuna.llm.line_dedup import dedup_lines
from lacuna.llm.manifest import Manifest
from lacuna.llm.min_max_dedup import min_max_groups
from lacuna.llm.min_max_hashing import MinMaxRule
from lacuna.llm.sharding import assign_shards
from lacuna.llm.token_alignment import Alignment
from lacuna.llm.tokenizing import Vocabulary
from lacuna.llm.toxicity import ToxicityModel
from lacuna.llm.unigram import unigram_scores
from lacuna.llm.web_archives import read_archives, write_archives
from lacuna.operators.joins import join_null_safe
from lacuna.sources.tables import read_table
from lacuna.sources.workspace import new_temp_path

END_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 8


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to ZIP-packaged web archives, with duplicates as revisit records, and read the records back."""
    archive_path = new_temp_path(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    records = read_archives(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document and their positions, allowing occasional word substitutions."""
    return find_overlaps(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log probability under the unigram and attention models, holding out one of seven folds."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(7, 2)
    baseline = unigram_scores(docs, ~held_out)
    scores = join_null_safe(
        attention_scores(docs, ~held_out, Vocabulary.load()), baseline, DOCUMENT_KEY
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "n_subwords",
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and match count, using 4-word shingles and a Jaccard threshold of 0.85."""
    groups = near_duplicate_groups(
        _read_documents(spark, folder), JaccardRule(width=4, similarity=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, classified at 0.5 (``predicted``) and its language's threshold (``rejected``)."""
    scores = toxicity_model(spark, folder).score(_read_documents(spark, folder))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the folder's labels, holding out one of five folds."""
    return ToxicityModel.fit(
        _read_documents(spark, folder),
        read_table(spark, folder, "labels").filter(~in_fold(5, 0)),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are at least 95% similar to an earlier line from each document, and report their sources."""
    return dedup_lines(_read_documents(spark, folder))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as best-fit packed token id matrices, then read back and summarize each sequence."""
    output_path = new_temp_path(spark, "packed-tokens")
    write_packed(
        _read_documents(spark, folder),
        output_path,
        Vocabulary.load(),
        END_ID,
        SEQUENCE_TOKENS,
    )
    checksums = {
        f"{name}_crc32": F.crc32(name) for name in ("input_ids", "position_ids")
    }
    return (
        read_packed(spark, output_path)
        .withColumns(checksums)
        .drop("input_ids", "position_ids")
    )


def harmonic_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset of each document chunk after harmonic bin packing."""
    chunks = pack_harmonic(
        _read_documents(spark, folder), Vocabulary.load(), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size, with its position (``slot``) in the shard."""
    return assign_shards(
        _read_documents(spark, folder), new_temp_path(spark, "slot-map"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and ``kept`` flag, using 5-word shingles and a Jaccard threshold of 0.85."""
    groups = min_max_groups(
        _read_documents(spark, folder), MinMaxRule(width=5, similarity=0.85)
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def audit_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Build a manifest of ``docs`` and verify every row of the copy against it. Proofs are returned as digests."""
    results = Manifest.build(docs, new_temp_path(docs.sparkSession, "manifest")).verify(
        copied_docs
    )
    proof_digest = hash_of(sibling_digests(F.col("path"))).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def aligned_tokenizations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how each text's byte-level and SentencePiece tokens align, and how common its links are in the corpus."""
    tokenizers = map(ByteTokenizer.load, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return Alignment.of(_read_documents(spark, folder), *tokenizers).summaries()


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
