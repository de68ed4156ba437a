import random
from collections import Counter

import numpy as np
import pytest

from flowtally.llm import mcd
from flowtally.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_rows, create_dataframe, rows


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert mcd.chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_mcd_fit_is_robust_to_outlier_cluster(spark, no_broadcast):
    rng = np.random.default_rng(1)
    covariance = np.array([[400, 270], [270, 225]])
    clean = rng.multivariate_normal([50, -20], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([80, -70], 2, (900, 2))])
    groups = {
        "clean": clean,
        "tainted": contaminated,
        "flat": np.ones((60, 2)),
        "few": clean[:9],
    }
    records = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = create_dataframe(spark, records, "group string, x double, y double")
    fits = {
        name: fit
        for name, *fit in rows(mcd.fit(points_df, ["x", "y"], 0.75, min_rows=10))
    }
    assert fits.keys() == {"clean", "tainted", "flat"}
    assert fits["tainted"][0] == pytest.approx([50, -20], abs=1.5)
    a, b, c = fits["clean"][1]
    assert [a * a, a * b, b * b + c * c] == pytest.approx([400, 270, 225], rel=0.1)
    assert fits["flat"][0] + fits["flat"][1] == pytest.approx([1, 1, 1, 0, 1])


def test_mcd_fit_is_independent_of_other_groups(spark):
    rng = np.random.default_rng(4)
    slow_converging_points = np.vstack(
        [rng.normal(0, 10, (800, 2)), rng.exponential(60, (240, 2))]
    )
    target_records = [("slow", *point) for point in slow_converging_points.tolist()]
    fast_converging_records = [(str(group), 1.0, 1.0) for group in range(300)] * 10

    def fit_target_group(records: list[tuple]) -> list[float]:
        points_df = create_dataframe(spark, records, "group string, x double, y double")
        fits_df = mcd.fit(points_df, ["x", "y"], 0.75, min_rows=10)
        ((_, mean, cholesky_factor),) = rows(fits_df.filter("group = 'slow'"))
        return mean + cholesky_factor

    assert fit_target_group(target_records + fast_converging_records) == pytest.approx(
        fit_target_group(target_records)
    )


def test_counts_and_base_rules_match_python_reference(spark):
    rng = random.Random(2)
    noise = [
        "".join(rng.choices(["a ", "b ", "\n", "<é>\r\n"], k=n))
        for n in range(0, 160, 4)
    ]
    boundary_texts = [f"a b c d e {prose(rng, n)} a b c d e" for n in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *boundary_texts,
        prose(rng, 9),
        prose(rng, 10),
        prose(rng, 20_000) * 2,
    ]
    records = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(documents(spark, records)).select(
        "row.doc_id",
        *[f"counts.{name}" for name in count_fields],
        "base_failed",
        "kept",
        "distance",
    )
    assert_rows(
        quality_df,
        [
            (i, *reference_quality_counts(t), not reference_quality_counts(t)[-1], None)
            for i, t in records
        ],
    )


def test_outliers_are_detected_per_group(spark):
    rng = random.Random(3)

    def generate_texts(n: int, transform=str) -> list[str]:
        return [transform(prose(rng, rng.randint(40, 300))) for _ in range(n)]

    cases = [
        (generate_texts(120) + [prose(rng, 12) for _ in range(10)], "en", "web", True),
        (generate_texts(15, str.upper), "en", "web", False),
        (generate_texts(15, lambda text: text.replace(" ", " | ")), "en", "web", False),
        (generate_texts(60, str.upper), None, None, True),
        (generate_texts(5), None, None, False),
        (generate_texts(2), "en", "small", True),
        (generate_texts(3, str.upper), "en", "small", False),
    ]
    records = [
        (int(should_keep), text, *group)
        for texts, *group, should_keep in cases
        for text in texts
    ]
    docs = documents(spark, records)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "source"),
        [r for r in records if r[0]],
    )
