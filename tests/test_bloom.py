from tests.support import collect_sorted_rows
from tillworks.operators.bloom import (
    build_bloom_filter,
    possibly_present,
    surely_absent,
)


def test_bloom_filter_splits_all_rows_without_false_negatives(spark):
    df = spark.range(2000).selectExpr("nullif(id, 1) AS id")
    bloom_filter = build_bloom_filter(df.filter("id % 10 = 0"), "id", 200)
    present, absent = (
        set(collect_sorted_rows(filter_fn(df, "id", bloom_filter)))
        for filter_fn in (possibly_present, surely_absent)
    )
    assert not present & absent and len(present | absent) == 2000
    assert {(key,) for key in range(0, 2000, 10)} <= present and len(present) < 220


def test_empty_bloom_filter_matches_no_rows(spark):
    df = spark.range(5)
    bloom_filter = build_bloom_filter(spark.range(0), "id", 0)
    assert (
        possibly_present(df, "id", bloom_filter).count(),
        surely_absent(df, "id", bloom_filter).count(),
    ) == (0, 5)
