import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from flowtally.llm.simhash import (
    block_masks,
    find_near_duplicate_links,
    fingerprint,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.brute_force import components_of
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, prose, split_words
from tests.support import assert_rows, create_dataframe, rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def flip_random_bits(
    rng: random.Random, value: int, n_bits: int, among: int = 64
) -> int:
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))
    )


def test_fingerprint_avoids_counter_overflow_on_long_text():
    text = "a b c d " + "e " * 70_000
    assert fingerprint(text.encode(), 4) == reference_fingerprint("e e e e")


@pytest.mark.parametrize("size", [0, 10**5, 10**8, 10**11])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(size):
    rng = random.Random(1)
    masks = block_masks(4, size)
    assert 2 ** (min(mask % 2**64 for mask in masks).bit_count() + 3) > size
    for diff_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(diff_bits & mask == 0 for mask in masks)


def test_bucket_tiling_preserves_connected_components(spark, no_broadcast):
    rng = random.Random(2)
    fingerprints = {
        flip_random_bits(rng, -1, rng.randint(3, 9), among=30) for _ in range(400)
    }
    for original in (to_signed_int64(rng.getrandbits(64)) for _ in range(100)):
        fingerprints |= {original, flip_random_bits(rng, original, rng.choice([4, 5]))}
    fingerprints_df = create_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    links = rows(
        find_near_duplicate_links(fingerprints_df, len(fingerprints), 4, tile=30)
    )
    assert components_of(links) == components_of(
        find_near_duplicate_pairs(fingerprints)
    )


def test_outlier_links_to_its_only_neighbor_in_dense_cluster(spark):
    dense_cluster = list(range(2**9))
    # Each outlier differs from one cluster member in four high bits, and from other outliers in eight.
    outliers = [fp | 0b1111 << 12 + 4 * n for n, fp in enumerate(dense_cluster[::60])]
    isolated_pair = [0b111111 << 50, 0b111111 << 50 | 1]
    fingerprints = [*dense_cluster, *outliers, *isolated_pair]
    fingerprints_df = create_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    links = rows(
        find_near_duplicate_links(fingerprints_df, len(fingerprints), 4, tile=6)
    )
    assert components_of(links) == components_of(
        find_near_duplicate_pairs(fingerprints)
    )
    assert len(components_of(links)) == 2


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d e", *["many copies of this"] * 50]
    for words in (prose(rng, 300).split() for _ in range(4)):
        for _ in range(8):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    records = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, "one"),
        (None, "alone"),
    ]
    records = [
        (doc_id, text, reference_fingerprint(text))
        for doc_id, text in [*records, records[9]]
    ]
    fingerprints = [fp for *_, fp in records]
    group_by_fp = {
        fp: group
        for group in components_of(find_near_duplicate_pairs(fingerprints * 2))
        for fp in group
    }
    ids_by_group = defaultdict(list)
    for doc_id, _, fp in records:
        ids_by_group[group_by_fp[fp]] += [] if doc_id is None else [doc_id]
    groups_df = find_near_duplicate_groups(
        documents(spark, [record[:2] for record in records])
    )
    assert_rows(
        groups_df.select("key.doc_id", "fingerprint", "first.doc_id"),
        [
            (doc_id, fp, min(ids_by_group[group_by_fp[fp]], default=None))
            for doc_id, _, fp in records
        ],
    )


def test_dedup_keeps_exactly_one_row_per_group(spark, no_broadcast, capsys):
    records = [
        (2, "Same text"),
        (2, "Same text"),
        (3, "same\ttext"),
        (None, "own"),
        (5, ""),
        (4, None),
    ]
    docs = documents(spark, records)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "Same text"), (None, "own"), (4, None)],
    )
    deduped_df.explain()
    assert "hashpartitioning(cast(" not in capsys.readouterr().out
