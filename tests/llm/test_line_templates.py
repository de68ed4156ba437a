import math
import random
from collections import defaultdict

from flowtally.llm.line_templates import (
    TreeSettings,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows

NAMES = "Ada Ben Cy Dee Eli".split()


def test_templates_mask_variable_fields_and_count_distinct_documents(
    spark, no_broadcast
):
    rng = random.Random(1)
    texts = [
        f"Posted by {name} in the news section\n"
        f"Posted by {prose(rng, 5)}\n"
        f"2024-03-0{n}  job\t{n * 17} finished, see https://example.org/{name}\n"
        f"{n} {n + 5} {n * 3}\n"
        + ("Only three have this\n" * 3 if n < 3 else "")
        + ("Just four have this" if n < 4 else "")
        for n, name in enumerate(NAMES)
    ]
    recurring_df = find_recurring_lines(
        documents(spark, [*enumerate(texts), (0, texts[0])]), TreeSettings(4)
    )
    assert_rows(
        recurring_df.filter("is_first")
        .select("key.doc_id", "template", "n_documents")
        .distinct(),
        [
            (0, "Posted by <*> in the news section", 5),
            (0, "<*> job <*> finished, see <*>", 5),
            (0, "Just four have this", 4),
        ],
    )


def test_templates_match_brute_force(spark):
    rng = random.Random(3)

    def generate_line() -> str:
        return " ".join(rng.choices("abcde", [9, 2, 1, 1, 1], k=rng.randint(1, 8)))

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(40)]
    distinct_lines = {
        tuple(line.split()) for text in texts for line in text.split("\n")
    }

    def build_template(tokens: list[str]) -> str:
        leaf = [
            other
            for other in distinct_lines
            if len(other) == len(tokens) and list(other[:2]) == tokens[:2]
        ]
        support = {
            i: sum(other[i] == tokens[i] for other in leaf)
            for i in range(2, len(tokens))
        }
        baseline_support = (
            sorted(support.values())[-math.ceil(0.6 * len(support))] if support else 0
        )
        wildcard_positions = {i for i in support if 2 * support[i] <= baseline_support}
        return " ".join(
            "<*>" if i in wildcard_positions else token
            for i, token in enumerate(tokens)
        )

    locations = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line_no, line_text in enumerate(text.split("\n")):
            locations[build_template(line_text.split())].append((doc_id, line_no))
    expected = [
        (*loc, template)
        for template in locations
        if len(dict(locations[template])) >= 3
        for loc in locations[template]
    ]
    assert any("<*>" in template for *_, template in expected)
    recurring_df = find_recurring_lines(
        documents(spark, list(enumerate(texts))), TreeSettings(3)
    )
    assert_rows(recurring_df.select("key.doc_id", "line_no", "template"), expected)


def test_drops_recurring_lines_and_preserves_other_text(spark, no_broadcast):
    rng = random.Random(2)
    bodies = [f" {prose(rng, 12)}\r\n\n{prose(rng, 9)}" for _ in range(12)]
    bodies.append("\n".join(prose(rng, 8) for _ in range(5000)))
    cases = [
        (i, f"Home\n{body}\nPage {i} of 99", body, 2) for i, body in enumerate(bodies)
    ]
    cases += [
        cases[3],
        (3, "Home\nanother text", "another text", 1),
        (None, "Home", "", 1),
    ]
    cases += [(20, text, text, 0) for text in EDGE_CASE_TEXTS]
    docs = documents(spark, [case[:2] for case in cases])
    cleaned_df = drop_recurring_lines(docs)
    assert cleaned_df.select("row.*").columns == docs.columns
    assert_rows(
        cleaned_df.select("row.doc_id", "row.text", "n_dropped", "n_lines"),
        [
            (i, remaining, n, 0 if text is None else text.count("\n") + 1)
            for i, text, remaining, n in cases
        ],
    )


def test_keep_first_retains_first_occurrence(spark):
    docs = documents(spark, [(i, "a copied\ntext") for i in (5, 3, 4)])
    cleaned_df = drop_recurring_lines(
        docs, TreeSettings(min_documents=3), keep_first=True
    )
    assert_rows(
        cleaned_df.select("row.doc_id", "row.text"),
        [(3, "a copied\ntext"), (4, ""), (5, "")],
    )
