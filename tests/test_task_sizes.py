"""Per-order aggregations scale shuffle partitions with fact table size, regardless of the caller's config. All test data is synthetic."""

import pytest

from tests.support import write_sample_load
from tillworks.analytics import regions
from tillworks.models import unusual_orders

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
QUERIES = [
    (regions, "sales_rollup"),
    (unusual_orders, "score_unusual_orders"),
]


@pytest.mark.parametrize(("module", "name"), QUERIES)
def test_shuffle_partitions_scale_with_fact_size(
    spark, tmp_path, monkeypatch, settings, module, name
):
    partition_counts = []
    original_materialize = module.materialize

    def materialize_spy(df, *args, **kwargs):
        partition_counts.append(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        return original_materialize(df, *args, **kwargs)

    write_sample_load(tmp_path)
    settings({SHUFFLE_PARTITIONS_KEY: "2"})
    monkeypatch.setattr("tillworks.session.ROWS_PER_SMALL_TASK", 1)
    monkeypatch.setattr(module, "materialize", materialize_spy)
    result_df = getattr(module, name)(spark, str(tmp_path))
    assert partition_counts[-1] == "4" and not result_df.isEmpty()
    assert (
        result_df.sparkSession is spark
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"
    )
