"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.plans import ads, trending


def test_distinct_users_within_five_percent(spark, sf001):
    messages, campaigns = ads._load(spark, sf001)
    views = ads.campaign_of(ads.view_events(messages), campaigns)
    exact = views.groupBy("campaign_id", "window_time").agg(F.countDistinct("user_id").alias("exact"))
    est = ads.ad_distinct_users_approx(spark, sf001)
    joined = exact.join(est, ["campaign_id", "window_time"], "full").collect()
    assert all(r.exact is not None and r.users_estimate is not None for r in joined)
    assert all(r.users_estimate >= 1 for r in joined)
    close = sum(abs(r.users_estimate - r.exact) <= 0.05 * r.exact for r in joined)
    assert close >= 0.95 * len(joined)


def test_distinct_tags_within_five_percent(spark, sf001):
    exact = trending.trending_tag_totals(spark, sf001)
    est = trending.distinct_tags_approx(spark, sf001)
    rows = exact.join(est, "tick", "full").collect()
    assert all(r.total is not None and r.total_estimate is not None for r in rows)
    assert all((r.total == 0) == (r.total_estimate == 0) for r in rows)
    close = sum(abs(r.total_estimate - r.total) <= 0.05 * r.total for r in rows)
    assert close >= 0.95 * len(rows)


def test_approximate_top_tags_bounds(spark, sf001):
    counts = {(r.tick, r.tag): r.n for r in trending.hashtag_rank_per_batch(spark, sf001).collect()}
    tenth = {}
    for (tick, _), n in counts.items():
        tenth.setdefault(tick, []).append(n)
    tenth = {t: (sorted(v, reverse=True)[9] if len(v) >= 10 else 0) for t, v in tenth.items()}
    window = {r.tick: r.occurrences for r in trending.trending_tag_totals(spark, sf001).collect()}
    approx = trending.trending_hashtags_approx(spark, sf001).collect()
    shown = {}
    for r in approx:
        c = counts.get((r.tick, r.tag), 0)
        w = window[r.tick]
        assert c >= 1
        assert c <= r.n_estimate <= c + 0.001 * w
        shown.setdefault(r.tick, set()).add(r.tag)
    for (tick, tag), c in counts.items():
        if c >= tenth[tick] + 0.002 * window[tick]:
            assert tag in shown.get(tick, set())
    assert all(len(tags) <= 10 for tags in shown.values())
