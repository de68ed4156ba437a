import random
import re

import pytest

from flowtally.llm.license_expressions import evaluate, to_postfix
from flowtally.llm.licenses import PHRASES, find_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents
from tests.support import assert_rows


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d OR e") == "a b c d with and or e or".split()
    assert to_postfix("((a OR b)) AND c */ AND d") == "a b or c and".split()


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("MIT OR GPL-3.0-only", "gpl mit", 0.2),
        ("MIT AND GPL-2.0+", "gpl mit", 0.6),
        ("CC0-1.0 OR MIT AND CC-BY-NC-SA-4.0", "cc0 mit cc-by-nc", 0.0),
        ("(CC0-1.0 OR MIT) AND CC-BY-NC-SA-4.0", "cc0 mit cc-by-nc", 0.8),
        ("GPL-2.0 WITH Classpath-exception-2.0.", "gpl", 0.4),
        ("MIT AND LicenseRef-Own", "mit unknown", 0.7),
        *[
            (malformed, "unknown", 0.7)
            for malformed in ("", "MIT OR", "(MIT", "(MIT OR ISC) WITH x")
        ],
    ],
)
def test_evaluate_returns_labels_and_restriction_score(expression, labels, restriction):
    assert evaluate(expression) == (set(labels.split()), restriction)


def test_finds_all_license_phrase_occurrences(spark):
    rng = random.Random(1)
    fragments = [*PHRASES, "CC", "BY", "MIT", "License", "submit", "é", "by2"]
    separators = [" ", "-", "_\n", "\x00", "", " "]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n))
        for n in range(40)
    ]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, "x " * 50_000 + "cc by"),
        (0, None),
    ]
    expected = []
    for doc_id, text in records:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = [
            (start, phrase)
            for start, word in enumerate(words)
            for phrase in sorted(PHRASES if word != "x" else ())
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        labels = sorted({PHRASES[phrase] for _, phrase in matches})
        expected.append((doc_id, len(words), [start for start, _ in matches], labels))
    actual = find_licenses(documents(spark, records))
    assert_rows(actual.select("doc_id", "n_words", "notices.word", "labels"), expected)


def test_parses_spdx_tag_to_end_of_line(spark):
    cases = [
        (
            "né /* SPDX-License-Identifier: (MIT OR GPL-2.0) */ AND SSPL-1.0",
            ["gpl", "mit"],
            0.2,
        ),
        (
            "spdx-license-identifier: ISC\nand # SPDX-License-Identifier: MPL-2.0",
            ["isc", "mpl"],
            0.4,
        ),
        (
            "All rights reserved. SPDX-License-Identifier",
            ["proprietary", "unknown"],
            1.0,
        ),
        ("no notice", [], 0.0),
    ]
    actual = find_licenses(documents(spark, [(1, text) for text, *_ in cases]))
    assert_rows(actual.select("labels", "restriction"), [case[1:] for case in cases])
