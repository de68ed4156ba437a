"""Validate queries on the full provided corpus against SQL, brute-force results and labels."""

import hashlib
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from flowtally.llm import queries, queries_sql
from flowtally.sources.tables import table_path
from tests.support import assert_rows, get_test_data_dir, rows

QUERY_SQL_PAIRS = [
    (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    (queries.quality_verdicts, queries_sql.TEXT_STATISTICS),
    (queries.license_labels, queries_sql.COMMON_LICENSE_NOTICES),
    (queries.secret_spans, queries_sql.GENERIC_SECRET_COUNTS),
    (queries.source_mix, queries_sql.SOURCE_SIZES),
]


@pytest.fixture
def tables() -> str:
    return get_test_data_dir("sf0.01")


def table_to_dict(data_dir: str, name: str, key_column: str, value_column: str) -> dict:
    table = pq.read_table(table_path(data_dir, name)).sort_by(key_column)
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_rule_based_columns_match_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(table_path(tables, "documents")))
        expected = conn.sql(sql)
        assert_rows(query(spark, tables).select(expected.columns), expected.fetchall())


def test_flags_documents_sharing_an_8gram_with_benchmark(spark, tables):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_texts = pq.read_table(table_path(tables, "benchmark"))["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_texts))
    texts = table_to_dict(tables, "documents", "doc_id", "text")
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    ]
    assert expected
    flagged = queries.benchmark_contamination(spark, tables).filter("contaminated")
    assert_rows(flagged.select("doc_id"), expected)


def test_repeated_substrings_match_brute_force(spark, tables):
    seen, expected = set(), []
    for doc_id, text in table_to_dict(tables, "documents", "doc_id", "text").items():
        data = (text or "").encode()
        shingles, duplicate_mask = [
            data[i : i + 50] for i in range(len(data) - 49)
        ], bytearray(len(data))
        for start in (i for i, shingle in enumerate(shingles) if shingle in seen):
            duplicate_mask[start : start + 50] = b"x" * 50
        seen.update(shingles)
        deduplicated_hash = hashlib.sha256(
            bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                duplicate_mask.count(b"x"),
                len(re.findall(b"x+", duplicate_mask)),
                deduplicated_hash,
            )
        )
    assert_rows(queries.repeated_substrings(spark, tables), expected)


def test_quality_verdicts_agree_with_labels(spark, tables):
    labels = table_to_dict(tables, "labels", "doc_id", "quality")
    verdicts = rows(
        queries.quality_verdicts(spark, tables).select("doc_id", "base_failed", "kept")
    )
    high_quality_verdicts = [
        kept
        for doc_id, failed, kept in verdicts
        if labels.get(doc_id) == 1 and not failed
    ]
    low_quality_verdicts = [
        kept for doc_id, _, kept in verdicts if labels.get(doc_id) == 0
    ]
    assert sum(high_quality_verdicts) / len(high_quality_verdicts) >= 0.99
    assert sum(low_quality_verdicts) / len(low_quality_verdicts) <= 0.05
