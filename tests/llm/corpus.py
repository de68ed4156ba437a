"""Synthetic documents for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.tables import SCHEMAS
from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "Ünï côdé 😀   ZWEI\x00null\x1f",
]

# Names that the operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key count size bucket leaf blob fingerprint group dropped kept draw a.b".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wa xi yo zu an el is or ut".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int) -> str:
    """Generate random words of one to four syllables; repeated word sequences are rare."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build a DataFrame of ID, text and optional language and source, plus conflicting columns."""
    docs = create_dataframe(spark, records, SCHEMAS["documents"]).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
