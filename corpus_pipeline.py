"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage consumes the output of the previous one. Every stage except the last preserves its input
columns, including any extra ones, and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.decontamination import (
    find_leaks,
    add_line_fragments,
    drop_contaminated_documents,
)
from flowtally.llm.line_templates import drop_recurring_lines
from flowtally.llm.mixing import mix_sources
from flowtally.llm.quality import filter_by_quality
from flowtally.llm.queries import SOURCE_WEIGHTS
from flowtally.llm.simhash import drop_near_duplicates
from flowtally.llm.tables import read_table
from flowtally.plans.scratch import save_step
from flowtally.plans.settings import get_or_create_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and outliers within each language and source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate recurring lines across documents and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Unchanged ones are kept, even if null or empty.
    """
    deduped_df = drop_recurring_lines(docs, keep_first=True)
    retained_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("row.text").rlike(r"\S")
    )
    return retained_df.select("row.*").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Null texts and texts with no words share one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left by line dedup."""
    benchmark_df = add_line_fragments(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated_documents(docs, find_leaks(docs, benchmark_df))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks for training; ``slot`` and ``offset`` define their order."""
    return mix_sources(docs, SOURCE_WEIGHTS).texts()


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each to the shared directory.

    A stage's input and intermediate tables are dropped as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save_step(partial(stage, spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.drop()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.tables).write.parquet(arguments.output)
