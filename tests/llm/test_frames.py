import pytest

from cupel.llm import frames
from tests.llm.support import create_text_df
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("words", [1, 10, 2**20])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", words)
    df = create_text_df(spark, [(key, "text") for key in [*range(900), 3, None]])
    keys_df = spark.range(0, 2000, 3).selectExpr("int(nullif(id, 6)) AS doc_id")
    result = frames.bloom_semi_join(df, keys_df.union(keys_df), "doc_id")
    assert result.columns == df.columns
    assert collect_sorted_rows(result, "doc_id") == [
        (key,) for key in [0, 3, 3, *range(9, 900, 3)]
    ]
