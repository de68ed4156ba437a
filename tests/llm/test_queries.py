"""End-to-end tests for the LLM queries and the corpus pipeline."""

import hashlib
import random

import pytest

import corpus_pipeline
from flowtally.cli.main import get_public_functions
from flowtally.llm import queries
from flowtally.llm.tables import SCHEMAS
from flowtally.plans.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import add_parquet_file, assert_rows, rows

QUERIES = get_public_functions(queries) | {"pipeline": corpus_pipeline.run}


def write_tables(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        add_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert_rows(QUERIES[name](spark, write_tables(tmp_path)), [])


def test_reports_summarize_operator_results(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    text = f"MIT License, cc-by. All rights reserved; token={'0' * 32}"
    data_dir = write_tables(
        tmp_path, documents=[(1, text), (2, f"{text} é"), (3, None)]
    )
    labels = (2, 0, 2, "cc-by,mit", "cc-by,mit,proprietary", 1.0)
    assert_rows(
        queries.license_labels(spark, data_dir),
        [(1, 9, *labels), (2, 10, *labels), (3, 0, 0, None, None, "", "", 0.0)],
    )
    spans = (1, 0, 1, sha256("assign:41:79,hex:47:79"), "assign:41:79,hex:47:79")
    assert_rows(
        queries.secret_spans(spark, data_dir),
        [(1, *spans), (2, *spans), (3, 0, 0, 0, sha256(""), "")],
    )
    assert_rows(
        queries.repeated_substrings(spark, data_dir),
        [
            (1, 79, 0, 0, sha256(text)),
            (2, 82, 79, 1, sha256(" é")),
            (3, 0, 0, 0, sha256("")),
        ],
    )
    assert_rows(
        queries.simhash_groups(spark, data_dir).filter("doc_id = 3"), [(3, "0" * 16, 3)]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows(spark, tmp_path, stage):
    records = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, None)]
    expected_counts = {
        "quality_rules": 0,
        "line_dedup": 11,
        "near_dedup": 3,
        "decontaminate": 11,
        "mix": 4,
    }
    result_df = stage(
        spark, documents(spark, records), write_tables(tmp_path, benchmark=records)
    )
    assert len(rows(result_df)) == expected_counts[stage.__name__]


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = prose(rng, 25)
    texts = {i: f"Visitor number {i}\n{prose(rng, 200)}" for i in range(70)}
    texts |= {
        70: prose(rng, 200).upper(),
        71: "Visitor number 9\n" * 2 + "Visitor number 8",
    }
    texts |= {
        72: texts[5].replace(" a", " A", 1),
        73: f"{prose(rng, 90)} {benchmark_text} {prose(rng, 9)}",
    }
    data_dir = write_tables(tmp_path, benchmark=[(1, benchmark_text)])
    docs = documents(spark, [(i, text, "en", "web") for i, text in texts.items()])
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(filter_stages, ({70, 71}, set(), {72}, {73})):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_docs.columns
        assert_rows(
            input_docs.select("doc_id").exceptAll(docs.select("doc_id")),
            zip(removed_ids),
        )
    assert_rows(
        docs.filter("text like 'Visitor%'").select("doc_id", "n_chars"),
        [(0, len(texts[0]))],
    )
    assert (
        sum(chunk.n_words for chunk in mix_stage(spark, docs, data_dir).collect())
        == 70 * 200 + 3
    )
