"""Detect license notices and SPDX identifier tags in documents.

A single Aho-Corasick automaton matches all phrases in one pass over the text. Documents are
processed within their input partition, so no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowtally.functions.text import or_empty
from flowtally.llm.license_expressions import RESTRICTION_BY_FAMILY, UNKNOWN, evaluate

# License notice phrases (lowercase, without punctuation) mapped to their license family.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = BASE_PHRASES | {
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "business source license": "busl",
    "server side public license": "sspl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
    "proprietary and confidential": "proprietary",
}
SPDX_TAG = "spdx license identifier"

# A word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = b"".join(
    c.lower() if _WORD.match(c) else b" " for c in map(int.to_bytes, range(256))
)

_NOTICE_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


def _extract_tag_values(text: bytes, tag_positions: list[int]) -> dict[int, str]:
    """Map each tag's starting word index to the text after it, up to the line end or next tag."""
    last_word_offset = SPDX_TAG.count(" ")
    boundary_positions = {
        *tag_positions,
        *(pos + last_word_offset for pos in tag_positions),
    }
    matches = {
        pos: match
        for pos, match in enumerate(_WORD.finditer(text))
        if pos in boundary_positions
    }
    ends = [matches[pos].start() for pos in tag_positions[1:]] + [len(text)]
    values = (
        text[matches[pos + last_word_offset].end() : end]
        for pos, end in zip(tag_positions, ends)
    )
    lines = (value.partition(b"\n")[0].lstrip(b" \t:=\"'") for value in values)
    return {
        pos: line.decode(errors="replace") for pos, line in zip(tag_positions, lines)
    }


def _scan_notices(
    text: bytes, automaton: ahocorasick.Automaton, phrases: Mapping[str, str]
):
    words = text.translate(_NORMALISATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, n_spaces, prev_end = [], 0, 0
    for end, phrase in automaton.iter(normalised):
        n_spaces = n_spaces + normalised.count(" ", prev_end, end)
        prev_end = end
        matches.append((n_spaces - phrase.count(" ") - 1, phrase))
    matches.sort()

    tag_positions = [pos for pos, phrase in matches if phrase == SPDX_TAG]
    tag_values = _extract_tag_values(text, tag_positions) if tag_positions else {}
    notices = []
    for pos, phrase in matches:
        if phrase == SPDX_TAG:
            labels, restriction = evaluate(tag_values[pos])
        else:
            labels = [phrases[phrase]]
            restriction = RESTRICTION_BY_FAMILY.get(phrases[phrase], UNKNOWN)
        notices.append((pos, phrase, sorted(labels), restriction))
    return len(words), notices


def find_licenses(
    docs_df: DataFrame, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, ``labels`` and ``restriction`` for each row.

    A notice is a match of a phrase or SPDX identifier tag, ignoring ASCII case and punctuation
    between words. It holds the zero-based index of its first ``word``, the ``phrase``, ``labels``
    and a ``restriction``. The expression after a tag is evaluated; malformed expressions and
    unlisted licenses are labelled ``unknown``.

    Each document gets the sorted, distinct labels of its notices and their maximum restriction.
    Null or empty text has no words, no labels and restriction 0. Null and duplicate ids pass
    through, and other columns are ignored.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase in [*phrases, SPDX_TAG]:
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        for batch in batches:
            results = [
                _scan_notices(text.as_py(), automaton, phrases)
                for text in batch["text"]
            ]
            word_counts = [n for n, _ in results]
            notices = [matches for _, matches in results]
            yield pa.record_batch(
                [batch["doc_id"], word_counts, notices], schema=_SCAN_SCHEMA
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    return texts_df.mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(F.flatten("notices.labels"))),
            "restriction": F.coalesce(F.array_max("notices.restriction"), F.lit(0.0)),
        }
    )
