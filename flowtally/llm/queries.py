"""Queries that run each corpus operator on a table in a data directory and report per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.decontamination import summarise_contamination, find_leaks
from flowtally.llm.html_extraction import extract_main_text
from flowtally.llm.licenses import BASE_PHRASES, find_licenses
from flowtally.llm.line_templates import drop_recurring_lines
from flowtally.llm.lm_scoring import score_documents
from flowtally.llm.mixing import mix_sources
from flowtally.llm.quality import evaluate_quality
from flowtally.llm.secret_scan import BASE_RULES, BlobLedger
from flowtally.llm.simhash import find_near_duplicate_groups
from flowtally.llm.substring_dedup import remove_repeated_substrings
from flowtally.llm.tables import read_table
from flowtally.plans.scratch import create_scratch_folder

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on a 90% split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_contamination(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        *[f"counts.{name}" for name in count_fields],
        "base_failed",
        "kept",
        "distance",
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in at least ten documents."""
    cleaned_df = drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select("row.doc_id", "n_lines", "n_dropped", "row.text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report per-document results."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and score their restrictiveness from 0 to 1.

    The base columns cover only the four most common notice phrases.
    """
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    base_labels = F.sort_array(F.array_distinct(F.flatten(base_notices["labels"])))
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(base_notices).alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "key.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets and report their spans as kind:start:end.

    The counts and digest cover only the three generic rules. If a ``ledger`` directory is given,
    texts scanned in an earlier run are not rescanned.
    """
    blob_ledger = BlobLedger(
        spark, ledger or create_scratch_folder(spark, "ledger").path
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return blob_ledger.scan(read_table(spark, data_dir, "documents")).select(
        "path.doc_id",
        *[_count(filter_findings(kind)).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing with source weights 5, 2, 1, 5, ..."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()
