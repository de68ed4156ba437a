import pytest

from flowtally.operators import sieve
from tests.support import assert_rows, create_dataframe, rows


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_prefiltered_joins_match_standard_joins_regardless_of_filter_saturation(
    spark, no_broadcast, monkeypatch, filter_words
):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", filter_words)
    keys = [*range(600), 3, 3, 4, 4, None]
    left = create_dataframe(
        spark, [(key, "wide") for key in keys], "key bigint, body string"
    )
    right_rows = [(key, 1) for key in range(0, 900, 3)] + [(3, 2), (None, 3)]
    right = create_dataframe(spark, right_rows, "key bigint, value int")
    assert_rows(
        sieve.prefiltered_left_join(left, right, "key"),
        rows(left.join(right, "key", "left")),
    )
    assert_rows(
        sieve.prefiltered_anti_join(left, right, "key"),
        rows(left.join(right, "key", "anti")),
    )
