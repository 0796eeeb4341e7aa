"""Values at the limits of their types, and database loads that run twice."""

import pytest

from tributary.operators.scan import Running, running, running_by

LARGEST, SMALLEST = 2**63 - 1, -(2**63)


@pytest.mark.parametrize("ranges", [1, 3])
def test_running_extremes_reach_the_limits(spark, ranges):
    rows = [(1, None, None), (2, LARGEST, SMALLEST), (3, None, None), (4, 5, 5)]
    df = spark.createDataFrame([("k", *r) for r in rows], "k string, seq long, x long, y long")
    aggs = [Running("low", "min", "x"), Running("high", "max", "y")]
    expected = [(None, None), (LARGEST, SMALLEST), (LARGEST, SMALLEST), (5, 5)]
    for out in (running(df, ["seq"], aggs, ranges), running_by(df, ["k"], ["seq"], aggs, ranges)):
        assert [(r.low, r.high) for r in out.orderBy("seq").collect()] == expected
