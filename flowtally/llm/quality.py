"""Quality rules: rejects documents whose statistics are outliers in their language and source.

What is ordinary differs between languages and sources, so apart from two base rules there are no
fixed thresholds. Each group gets a robust fit (see :mod:`flowtally.llm.mcd`), and a document is
judged by its Mahalanobis distance from it. Everything runs in SQL functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.lambdas import let
from flowtally.functions.text import or_empty
from flowtally.llm import mcd
from flowtally.llm.columns import packed, words
from flowtally.operators.sieve import prefiltered_anti_join
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WINDOW = 5
# The statistics of a text of this many words owe as much to chance as to its kind.
_NOISY_WORDS = 20

# Each share as its part and whole, and the difference in its arcsine root that is immaterial.
_RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars", 0.04),
    "capitals": ("n_capitals", "word_chars", 0.05),
    "non_letters": ("n_non_letters", "word_chars", 0.08),
    "dup_lines": ("n_dup_lines", "n_lines", 0.2),
    "repeats": ("n_repeat_words", "n_words", 0.15),
}
_WORD_LENGTH_TOLERANCE = 0.08


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs more than once."""

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(_WINDOW))
        )
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *[F.get(ordered, i + side)["window"] for side in (-1, 1)]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def count(windows: Column) -> Column:
        entries = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            some, let(let(F.sort_array(entries), repeated_starts), covered)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(all_words) - _WINDOW + 1)
    windows = F.transform(
        starts, lambda i: F.array_join(F.slice(all_words, i, _WINDOW), " ")
    )
    return F.when(F.size(all_words) > _WINDOW, let(windows, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules look at, for a text that is not null."""

    def counts(parts: Column) -> Column:
        def matches(pattern: str) -> Column:
            return F.regexp_count(parts["marks"], F.lit(pattern))

        found, lines = parts["words"], parts["lines"]
        values = {
            "n_words": F.size(found),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": matches(f"[{SYMBOLS}]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(found, _count_repeated_words),
            "n_lines": F.size(lines),
            "n_capitals": matches(r"\p{Lu}"),
            "n_non_letters": matches(r"[^\p{L}\s\p{M}]"),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in values.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Classes of characters are counted in the little that is left without plain letters.
    marks = F.regexp_replace(text, r"[a-z ]+", "").alias("marks")
    return let(
        F.struct(words(text).alias("words"), lines.alias("lines"), marks), counts
    )


def _features() -> dict[str, Column]:
    """The statistics on scales where their spread hardly depends on their level."""

    def ratio(part: str, whole: str) -> Column:
        return F.col(f"counts.{part}") / F.greatest(f"counts.{whole}", F.lit(1))

    word_length = F.log1p(ratio("word_chars", "n_words")) / _WORD_LENGTH_TOLERANCE
    return {"word_length": word_length} | {
        name: F.asin(F.sqrt(F.least(ratio(part, whole), F.lit(1.0)))) / tolerance
        for name, (part, whole, tolerance) in _RATIO_FEATURES.items()
    }


def evaluate_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group: int = 50,
) -> DataFrame:
    """One row per input row: the ``carry`` columns as the struct ``row``, and the verdict.

    ``counts`` holds the :func:`text_statistics`. ``base_failed`` marks texts of under 10 words, and
    those with over 20% of their words in repeated five-word windows. Of the others, the tightest
    ``support`` in each ``lang`` and ``source`` define what is ordinary there. A document is
    ``kept`` if its ``distance``, discounted for short texts, is within the chi-square
    ``confidence``. A group of fewer than ``min_group`` is judged by its whole language; if that is
    too small as well, the distance is null and only the base rules apply.

    A null or empty text has no words and fails. A null language or source is a value of its own.
    Repeated rows each count and get the same verdict, rows that tie at the edge of the support
    share its last places, and an empty table gives an empty result.
    """
    if not (0.5 <= support < 1 and 0 < confidence < 1):
        raise ValueError("expected a support from 0.5 and a confidence, both below 1")
    measured = materialize(
        docs.select(
            packed(carry).alias("row"),
            F.to_json(F.array("lang", "source")).alias("own"),
            F.to_json(F.array("lang")).alias("pooled"),
            text_statistics(or_empty("text")).alias("counts"),
        )
    )
    n_words = F.col("counts.n_words")
    features = _features()
    repetitive = 100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    rows = measured.withColumns(
        features | {"base_failed": (n_words < MIN_WORDS) | repetitive}
    )

    scopes = ("own", "pooled")
    sound = rows.filter(~F.col("base_failed"))
    members = sound.select(F.explode(F.array(*scopes)).alias("group"), *features)
    fits = mcd.fit(members, list(features), support, min_group)
    for scope in scopes:
        fit = F.struct("mean", "factor").alias(f"{scope}_fit")
        rows = lookup(
            rows, fits.select(F.col("group").alias(scope), fit), [scope], "left"
        )
    fit = F.coalesce(*[f"{scope}_fit" for scope in scopes])
    rows = rows.withColumns({"mean": fit["mean"], "factor": fit["factor"]})

    squared = F.col("squared_distance") * n_words / (n_words + _NOISY_WORDS)
    ordinary = F.coalesce(
        squared <= mcd.chi_square_quantile(confidence, len(features)), F.lit(True)
    )
    return mcd.with_squared_distance(rows, list(features)).select(
        *("row", "counts", "base_failed"),
        (~F.col("base_failed") & ordinary).alias("kept"),
        F.sqrt(squared).alias("distance"),
    )


def filter_by_quality(docs: DataFrame, **rules) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` keeps.

    Documents are judged under a digest, so no working table holds a copy of their texts.
    """
    # The verdict does not depend on the id, which only spreads the copies of a text over tasks.
    ids = {"doc_id"}.intersection(docs.columns)
    key = F.struct(
        *ids, "lang", "source", F.unhex(F.sha2("text", 256)).alias("digest")
    ).alias("key")
    verdicts = evaluate_quality(
        docs.select(key, "text", "lang", "source"), ["key"], **rules
    )
    rejected = verdicts.filter(~F.col("kept")).select("row.key")
    keyed = docs.select(key, packed(docs.columns).alias("row"))
    return prefiltered_anti_join(keyed, rejected, "key").select("row.*")
