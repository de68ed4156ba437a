import os
import random
import re

import numpy as np
import pytest

from flowtally.llm.substring_dedup import remove_repeated_substrings
from flowtally.llm.suffix_sort import build_exact_lcp, build_hashed_lcp, sort_suffixes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, get_total_bytes_written, create_dataframe


def reference_substring_dedup(records: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        deduped_text = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append((doc_id, len(text), deduped_text, spans))
    return results


def test_hashed_lcp_matches_exact_lcp():
    rng = np.random.default_rng(1)
    text = (rng.random(900) < 0.03).astype(np.uint8)
    pairs = rng.integers(851, size=(2, 5000))
    assert (
        build_hashed_lcp(text, 50)(*pairs) == build_exact_lcp(text, 50)(*pairs)
    ).all()


# Base 1 reduces the hash to the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [1, 0x100000001B3])
def test_suffix_sort_handles_hash_collisions(base):
    rng = np.random.default_rng(2)
    text = rng.integers(2, size=600).astype(np.uint8)
    group_sizes = np.array([1, 2, 3, 64, 1, 333, 7])
    suffixes = rng.permutation(591)[: group_sizes.sum()]
    groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    keys = [
        (group, text[offset : offset + 10].tobytes())
        for group, offset in zip(groups, suffixes)
    ]
    order, lcp = sort_suffixes(text, suffixes, group_sizes, 10, base)
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    for (prev_group, a), (group, b), length in zip(
        sorted(keys), sorted(keys)[1:], lcp[1:]
    ):
        assert length == (prev_group == group) * len(os.path.commonprefix([a, b]))


@pytest.mark.parametrize("length", [17, 50])
def test_substring_dedup_matches_brute_force(spark, no_broadcast, length):
    rng = random.Random(length)
    source = prose(rng, 300)
    boilerplate = prose(rng, 20)
    long_text = prose(rng, 40_000)

    def sample_excerpt() -> str:
        return source[rng.randrange(len(source)) :][: rng.randint(10, 120)]

    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:100_000] + "!" + long_text[100_000:],
        "ab" * 500,
        "ba" * 90,
    ]
    texts += [
        f"{sample_excerpt()}{prose(rng, 5)}{sample_excerpt()}" for _ in range(100)
    ]
    texts += [
        f"{prose(rng, 3)} {boilerplate[rng.randrange(9):]} {sample_excerpt()}"
        for _ in range(400)
    ]
    texts += ["".join(rng.choices("\x00é", [20, 1], k=150)) for _ in range(30)]
    texts += [char * (length + delta) for char, delta in zip("xxyy", (0, 0, -1, -1))]
    records = list(zip(rng.sample(range(-5, 10**12), len(texts)), texts))
    records += [
        records[-3],
        (-9, "z" * 70),
        (-9, "z" * 80),
        (None, source),
        (10**13, source),
    ]
    result_df = remove_repeated_substrings(documents(spark, records), length)
    assert_rows(result_df, reference_substring_dedup(records, length))


def measure_io_amplification(spark, records: list[tuple]) -> float:
    """Verify the dedup output and return the bytes shuffled and written per byte of input text."""
    docs = create_dataframe(spark, records, "doc_id bigint, text string")
    bytes_before = get_total_bytes_written(spark)
    assert_rows(
        remove_repeated_substrings(docs), reference_substring_dedup(records, 50)
    )
    return (get_total_bytes_written(spark) - bytes_before) / sum(
        len((text or "").encode()) for _, text in records
    )


def test_duplicate_text_is_not_shuffled_per_overlapping_frame(spark, no_broadcast):
    rng = random.Random(3)
    texts = [prose(rng, 1500) for _ in range(40)]
    texts += [f"{text[:3000]}!{text[3000:]} {text[500:700]}" for text in texts]
    records = list(zip(rng.sample(range(1000), len(texts)), texts))
    records += [
        records[0],
        (records[1][0], texts[2][40:]),
        (None, texts[3]),
        (-1, None),
        (-2, ""),
    ]
    assert measure_io_amplification(spark, records) < 8
