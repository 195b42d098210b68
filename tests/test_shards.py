"""Tests for key lookups that avoid a full table scan."""

import pytest

from reelindex.operators.shards import ShardedRows


@pytest.fixture
def links(spark, configure):
    configure(
        {"parquet.block.row.count.limit": "500", "parquet.page.row.count.limit": "100"}
    )
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 1 THEN string(id % 20000) END AS key"
    )
    return ShardedRows(spark.range(60_000).selectExpr(key_expr, "id AS film"), ["key"])


def create_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "key string")


@pytest.mark.parametrize(
    "keys", [[], ["hot", None, "7", "7", "absent"], [*map(str, range(9000))]]
)
def test_covering_returns_each_matching_row_once(spark, links, keys):
    lookup_keys = set(keys)
    rows = links.covering(create_keys_df(spark, keys)).collect()
    assert len(set(rows)) == len(rows)
    assert set(rows) >= {row for row in links.all().collect() if row.key in lookup_keys}


@pytest.mark.parametrize("count", [3, 20])
def test_covering_scans_about_one_row_group_per_key(spark, links, count):
    result_df = links.covering(create_keys_df(spark, map(str, range(count))))
    result_df.collect()
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert count <= scan.metrics().apply("numOutputRows").value() <= (count + 1) * 500
