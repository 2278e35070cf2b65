"""Sessions, click attribution, outages and the current report against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from streamtally.plans import ads, devices, trending, words
from streamtally.sources.tables import read_table
from streamtally.streaming import batches, tick_counts


def _events(spark, folder):
    return ads.ad_events_parsed(spark, folder).select(*ads.AD_FIELDS).distinct().collect()


def test_user_sessions(spark, odd):
    times = defaultdict(list)
    for e in _events(spark, odd):
        times[e.user_id].append(e)
    expected = set()
    for user, events in times.items():
        events.sort(key=lambda e: e.event_time)
        sessions = [[events[0]]]
        for a, b in zip(events, events[1:]):
            sessions.append([b]) if b.event_time - a.event_time >= 600_000 else sessions[-1].append(b)
        for s in sessions:
            kinds = Counter(e.event_type for e in s)
            expected.add((user, s[0].event_time, s[-1].event_time, len(s), kinds["view"], kinds["click"], len({e.ad_id for e in s})))
    got = [tuple(r) for r in ads.ad_user_sessions(spark, odd).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_click_attribution(spark, odd):
    events = _events(spark, odd)
    campaigns = {r.ad_id: r.campaign_id for r in read_table(spark, odd, "ad_campaigns").collect()}
    views = defaultdict(list)
    for e in events:
        if e.event_type == "view":
            views[e.user_id, e.ad_id].append(e.event_time)
    expected = {
        (e.user_id, e.ad_id, e.event_time,
         max((v for v in views[e.user_id, e.ad_id] if e.event_time - 1_800_000 <= v <= e.event_time), default=None),
         campaigns.get(e.ad_id, "UNKNOWN"))
        for e in events if e.event_type == "click"
    }
    got = [tuple(r) for r in ads.ad_click_attribution(spark, odd).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_device_outages(spark, odd):
    taken = defaultdict(set)
    for r in devices.typed_lines(read_table(spark, odd, "device_lines")).collect():
        if r.deviceId is not None and r.eventTime is not None:
            taken[r.deviceId].add(r.eventTime)
    end = max(r.landed_at for r in read_table(spark, odd, "device_lines").collect())
    expected = set()
    for device, times in taken.items():
        ordered = sorted(times)
        for a, b in zip(ordered, [*ordered[1:], None]):
            if ((b or end) - a).total_seconds() > 120:
                expected.add((device, a, b))
    assert {tuple(r) for r in devices.device_outages(spark, odd).collect()} == expected


def test_current_report_is_the_last_of_all(spark, odd):
    every = trending.trending_report_lines(spark, odd).collect()
    last = max(r.tick for r in every)
    expected = {(r.line_no, r.line) for r in every if r.tick == last}
    assert {(r.line_no, r.line) for r in tick_counts.trending_report_current(spark, odd).collect()} == expected


def test_engine_batches_hold_every_word(spark, odd):
    rows = batches.word_count_per_stream_batch(spark, odd).collect()
    total = Counter()
    for r in rows:
        total[r.word] += r.n
    assert total == {r.word: r.n for r in words.word_count_running(spark, odd).collect()}
    assert len({(r.batch_id, r.first_tick, r.last_tick) for r in rows}) == len({r.batch_id for r in rows})


def test_preview_shows_the_first_rows_of_each_batch(spark, odd):
    counts = {(r.tick, r.word): r.n for r in words.word_count_per_batch(spark, odd).collect()}
    shown = words.batch_preview(spark, odd).collect()
    assert all(counts[r.tick, r.word] == r.n for r in shown)
    sizes = Counter(t for t, _ in counts)
    assert Counter(r.tick for r in shown) == {t: min(10, n) for t, n in sizes.items()}
