import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from flowtally.llm.mixing import golden_stride, mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_rows, rows


def compute_redistributed_targets(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: capped.get(source, weight * words_per_weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


@pytest.mark.parametrize("slots", [1, 2, 30, 1024, 30_030])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    stride = golden_stride(slots)
    points = [slot * stride % slots for slot in range(slots)]
    assert sorted(points) == list(range(slots))
    running_counts = accumulate(point < 0.3 * slots for point in points)
    assert (
        max(abs(count - 0.3 * length) for length, count in enumerate(running_counts, 1))
        < 4
    )


def test_targets_are_capped_redistributed_and_met(spark, no_broadcast):
    rng = random.Random(1)
    doc_counts = {"": 1, "Z": 60, "a": 9, "b": 11, "é": 30, None: 20}
    texts = [
        (prose(rng, rng.randint(5, 90)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [(text, "a") for text in EDGE_CASE_TEXTS] + [(None, "c")]
    records = [(i, text, None, source) for i, (text, source) in enumerate(texts)]
    records += [records[5], (None, "no id", None, "b")]
    sizes = Counter()
    for _, text, _, source in records:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(
        sizes, dict(zip(["", "Z", "a", "b", "c", "é", None], cycle([5, 2, 1])))
    )
    assert targets[""] == 3 * sizes[""] and targets["b"] == 3 * sizes["b"]

    usage = rows(
        mix_sources(documents(spark, records), (5, 2, 1), block_words=16).usage()
    )
    assert Counter(row[:2] for row in usage) == Counter(
        (r[0], len(split_words(r[1]))) for r in records
    )
    sampled_by_source = Counter()
    for _, doc_size, source_size, target, sampled_words, source, _ in usage:
        assert (source_size, target) == pytest.approx((sizes[source], targets[source]))
        assert sampled_words <= 3 * doc_size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=0.5)
    reordered_mix = mix_sources(
        documents(spark, records[::-1]).repartition(5), (5, 2, 1), block_words=16
    )
    assert_rows(reordered_mix.usage(), usage)


def test_slots_contain_fixed_size_verbatim_blocks_interleaved_by_weight(spark):
    rng = random.Random(2)
    records = [
        (i, prose(rng, 25).replace("a ", "a\n"), None, "abc"[i % 3]) for i in range(90)
    ]
    records.append((90, prose(rng, 1750), None, "a"))
    mix = mix_sources(
        documents(spark, records), {"a": 3, "b": 1}, share=2.0, block_words=20
    )
    slot_sizes, slot_sources = Counter(), {}
    for chunk in mix.texts().orderBy("slot", "offset").collect():
        doc_text = records[chunk.doc_id][1]
        assert chunk.text in doc_text
        assert (
            chunk.text.split() == doc_text.split()[chunk.first_word :][: chunk.n_words]
        )
        assert chunk.offset == slot_sizes[chunk.slot]
        assert slot_sources.setdefault(chunk.slot, chunk.source) == chunk.source
        slot_sizes[chunk.slot] += chunk.n_words
    assert (
        slot_sizes == dict.fromkeys(range(400), 20) and "c" not in slot_sources.values()
    )
    running_counts = accumulate(source == "b" for source in slot_sources.values())
    assert (
        max(abs(count - length / 4) for length, count in enumerate(running_counts, 1))
        < 3
    )
