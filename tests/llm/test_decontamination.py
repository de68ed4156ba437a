import random

import numpy as np

from flowtally.llm.cgk import EditIndex, find_best_match
from flowtally.llm.decontamination import (
    summarise_contamination,
    find_leaks,
    add_line_fragments,
    drop_contaminated_documents,
)
from flowtally.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, create_dataframe


def min_edit_distance(item: list, text: list) -> int:
    costs = [0] * (len(text) + 1)
    for item_token in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (item_token != text_token),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(rng: random.Random, item: list[int], n_edits: int) -> list[int]:
    edited = list(item)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[position : position + n_deleted] = [rng.randrange(500)] * n_inserted
    return edited


def test_best_match_distance_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(500):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 70))
            for min_length in (1, 0)
        )
        assert find_best_match(item, text)[0] == min_edit_distance(item, text)


def test_edit_index_meets_recall_target_and_reports_exact_distances():
    rng = random.Random(2)
    items = [rng.choices(range(500), k=rng.randint(8, 64)) for _ in range(100)]
    index = EditIndex(
        np.concatenate(items), np.array(list(map(len, items))), 0.2, 0.99, seed=0
    )
    for edit_rate, min_recall in ((0, 1), (0.1, 0.99), (0.2, 0.97), (0.5, 0.9)):
        texts = [
            [7, 8, *apply_random_edits(rng, item, int(edit_rate * len(item))), 9]
            for item in items * 5
        ]
        distances = [
            min_edit_distance(item, text) for item, text in zip(items * 5, texts)
        ]
        expected = {
            (n, n % 100, d)
            for n, d in enumerate(distances)
            if 5 * d <= len(items[n % 100])
        }
        matches = index.search(np.concatenate(texts), np.array(list(map(len, texts))))
        actual = {match[:3] for match in matches}
        assert actual <= expected and len(actual) >= int(min_recall * len(expected))


def test_flags_contaminated_documents_and_keeps_clean_ones(spark, no_broadcast):
    rng = random.Random(3)
    short = prose(rng, 10)
    medium = prose(rng, 30)
    long = prose(rng, 150)
    edited_words = medium.split()
    edited_words[5], edited_words[20] = "changed", "two words"
    items = [
        (1, short),
        (1, short),
        (2, medium),
        (None, long),
        (4, "one"),
        (5, None),
        (6, ""),
    ]
    contaminated = [
        (10, f"{prose(rng, 60_000)} “{short.upper()}!”"),
        (11, f"{prose(rng, 9)}, {' '.join(edited_words)}"),
        (12, medium.replace(" ", ",\n") + " " + short),
        (None, long),
        (None, long),
    ]
    partial_matches = [
        (13, " ".join(medium.split()[:15])),
        (14, " ".join(medium.split()[15:])),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), *partial_matches, (12, prose(rng, 500))]
    docs = documents(spark, contaminated + clean)
    leaks = find_leaks(
        docs, create_dataframe(spark, items, SCHEMAS["benchmark"]), block_items=3
    )
    expected_flagged = [
        (10, 1, 1, 0),
        (11, 1, 2, 3),
        (12, 2, 1, 0),
        (None, 1, None, 0),
        (None, 1, None, 0),
    ]
    assert_rows(
        summarise_contamination(docs, leaks),
        [(i, True, *rest) for i, *rest in expected_flagged]
        + [(i, False, 0, None, None) for i, _ in clean],
    )
    clean_docs = drop_contaminated_documents(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id", "text"), clean)


def test_empty_inputs_produce_no_leaks(spark):
    records = [(1, "a b c d e f g h i")]
    for doc_records, benchmark_records in (([], records), (records, [])):
        benchmark = create_dataframe(spark, benchmark_records, SCHEMAS["benchmark"])
        assert_rows(find_leaks(documents(spark, doc_records), benchmark), [])


def test_line_fragments_include_each_line_and_joined_first_and_last_lines(spark):
    benchmark = create_dataframe(spark, [(1, "a\nb\nc")], SCHEMAS["benchmark"])
    assert_rows(
        add_line_fragments(benchmark),
        [(1, t) for t in ("a\nb\nc", "a\nc", "a", "b", "c")],
    )
