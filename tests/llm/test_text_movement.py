"""Check that pipeline stages do not shuffle or copy the text of unaffected documents."""

import random

import pytest

import corpus_pipeline
from flowtally.llm.mixing import mix_sources
from flowtally.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import prose
from tests.support import add_parquet_file, get_total_bytes_written, rows

NUM_DOCUMENTS = 200


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a synthetic corpus and return its data directory and total text size."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts, benchmark_text = [prose(rng, 4000) for _ in range(NUM_DOCUMENTS - 3)], prose(
        rng, 25
    )
    texts[:10] = [f"Visitor number {n}\n{text}" for n, text in enumerate(texts[:10])]
    texts += ["too short", texts[-1], f"{prose(rng, 4000)} {benchmark_text}"]
    records = [
        (n, text, "en", "web" if n >= 10 else "news") for n, text in enumerate(texts)
    ]
    add_parquet_file(data_dir / "documents.parquet", records, SCHEMAS["documents"])
    add_parquet_file(
        data_dir / "benchmark.parquet", [(1, benchmark_text)], SCHEMAS["benchmark"]
    )
    return str(data_dir), sum(map(len, texts))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_does_not_shuffle_or_copy_clean_documents(
    spark, no_broadcast, corpus, stage
):
    (data_dir, text_bytes), bytes_before = corpus, get_total_bytes_written(spark)
    output_rows = rows(stage(spark, read_table(spark, data_dir, "documents"), data_dir))
    assert len(output_rows) == NUM_DOCUMENTS - (stage is not corpus_pipeline.line_dedup)
    assert get_total_bytes_written(spark) - bytes_before < text_bytes / 5


def test_mix_shuffles_only_sampled_texts(spark, no_broadcast, corpus):
    (data_dir, text_bytes), bytes_before = corpus, get_total_bytes_written(spark)
    chunks = rows(
        mix_sources(read_table(spark, data_dir, "documents"), {"news": 1}).texts()
    )
    assert {chunk[0] for chunk in chunks} == set(range(10))
    assert get_total_bytes_written(spark) - bytes_before < text_bytes / 5
