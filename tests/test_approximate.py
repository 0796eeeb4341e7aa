"""Approximate jobs stay within their stated error against exact answers."""

import numpy as np
import pytest

from oracle import duck
from tributary.plans import engagement, topics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_users_within_ten_percent(spark, data_root, folder):
    base = data_root / folder
    approx = {r["ad_type"]: r for r in engagement.audience_per_ad_type_approx(spark, str(base)).collect()}
    exact = {r["ad_type"]: r for r in engagement.audience_per_ad_type(spark, str(base)).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["rows"], a["clicks"]) == (e["rows"], e["clicks"])
        assert a["approx_users"] >= 1
        assert abs(a["approx_users"] - e["users"]) <= 0.1 * e["users"]


DELAYS = {
    "click_log": """
      SELECT epoch_us(arrival_ts) // 1000 - TRY_CAST(f[4] AS BIGINT) AS d FROM (
        SELECT arrival_ts, string_split(line, ',') f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
      WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
        AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
        AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL""",
    "ad_log": """
      SELECT epoch_us(arrival_ts) // 1000 - TRY_CAST(f[4] AS BIGINT) AS d FROM (
        SELECT arrival_ts, string_split(line, ',') f FROM ad_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
      WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
        AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL""",
    "key_lines": """
      SELECT epoch_us(arrival_ts) // 1000 - TRY_CAST(f[2] AS BIGINT) AS d FROM (
        SELECT arrival_ts, string_split(line, ',') f FROM key_lines
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL""",
}


def test_delay_quantiles_within_one_percent_of_rank(spark, data_root):
    base = data_root / "sf0.01"
    got = {r["topic"]: r for r in topics.approx_arrival_delay_quantiles(spark, str(base)).collect()}
    assert set(got) == set(DELAYS)
    for topic, sql in DELAYS.items():
        d = np.sort(duck(base, sql)["d"].to_numpy())
        assert got[topic]["messages"] == len(d)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            lo = d[max(0, int(np.floor((q - 0.01) * len(d))) - 1)]
            hi = d[min(len(d) - 1, int(np.ceil((q + 0.01) * len(d))))]
            assert lo <= got[topic][col] <= hi, (topic, q)
