"""Hand-built edge cases for the column functions and small jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally.functions.payloads import parse_ad_messages, parse_device_lines
from streamtally.functions.text import hashtag_filter, java_split, tokens, utf8_text
from streamtally.functions.time import epoch_window_start, tick_of
from streamtally.plans import devices
from streamtally.sources.lookup import parse_lookup_lines

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    # A no-break space and a zero-width space do not split.
    ("a\u00a0b c\u200bd", ["a\u00a0b", "c\u200bd"]),
    (None, None),
]


def test_tokens_follow_single_space_split(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES], "line string")
    got = [r[0] for r in df.select(tokens("line")).collect()]
    assert got == [expected for _, expected in TOKEN_CASES]


def test_java_split_on_commas(spark):
    cases = [("k,one,extra", ["k", "one", "extra"]), ("k,", ["k"]), ("k", ["k"]), (",x", ["", "x"]),
             (",,", []), ("a,,b,,", ["a", "", "b"]), ("", [""])]
    df = spark.createDataFrame([(s,) for s, _ in cases], "line string")
    got = [r[0] for r in df.select(java_split("line", ",")).collect()]
    assert got == [e for _, e in cases]


def test_lookup_lines_keep_fields_one_and_two(spark):
    lines = spark.createDataFrame(
        [(1, "k,one,extra"), (2, "k,two"), (3, "k"), (4, "k,"), (5, ""), (6, ",empty word"), (7, " K ,padded")],
        "line_no int, line string",
    )
    pairs, rejects = parse_lookup_lines(lines)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (1, "k", "one"), (2, "k", "two"), (6, "", "empty word"), (7, " K ", "padded")
    ]
    assert sorted(r.line_no for r in rejects.collect()) == [3, 4, 5]


def test_invalid_utf8_gives_null(spark):
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"bad \xff"),), (None,)], "v binary")
    assert [r[0] for r in df.select(utf8_text("v")).collect()] == ["ok", None, None]


def test_hashtags_are_tokens_starting_with_hash(spark):
    df = spark.createDataFrame([("#a #a #A # x#b #a, ##x mid#x",)], "line string")
    got = df.select(hashtag_filter(tokens("line"))).first()[0]
    assert got == ["#a", "#a", "#A", "#", "#a,", "##x"]


def test_ticks_and_epoch_windows(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 8, 0, 1, 999000, tzinfo=dt.timezone.utc), 19999), (None, -15000)],
        "ts timestamp, ms bigint",
    )
    rows = df.select(tick_of("ts").alias("t"), epoch_window_start("ms").alias("w")).collect()
    assert rows[0].t == 1772438401999 // 2000 and rows[0].w == 10000
    assert rows[1].t is None and rows[1].w == -10000


# Ad payloads made up for the test, one per validation rule.
AD_PAYLOADS = [
    ('{"user_id":"u","page_id":"p","ad_id":"a1","ad_type":"t","event_type":"view","event_time":"10000","ip_address":"i"}', None),
    (' {"user_id":"u","page_id":"p","ad_id":"a1","ad_type":"t","event_type":"view","event_time":19999,"ip_address":"i","sdk":{"v":1}} ', None),
    ('{"user_id":"u","page_id":"p","ad_id":"a1","ad_type":"t","event_type":"click","event_time":"15000"}', "missing_field"),
    ('{"user_id":"u","page_id":null,"ad_id":"a1","ad_type":"t","event_type":"view","event_time":"1","ip_address":"i"}', "missing_field"),
    ('{"user_id":true,"page_id":"p","ad_id":"a1","ad_type":"t","event_type":"view","event_time":"1","ip_address":"i"}', "missing_field"),
    ('{"user_id":"u","page_id":"p","ad_id":"a1","ad_type":"t","event_type":"view","event_time":"2026-03-02T08:00:00","ip_address":"i"}', "bad_event_time"),
    ('{"user_id":"u","page_id":"p","ad_id":"a1","ad_type":"t","event_type":"view","event_time":1.5,"ip_address":"i"}', "bad_event_time"),
    ('[{"user_id":"u"}]', "not_object"),
    ("null", "not_object"),
    ("", "not_object"),
    ('{"user_id":"u","page_id":', "not_object"),
    ('{"a":1} trailing', "not_object"),
    (None, "not_object"),
]


def test_ad_payload_reasons(spark):
    rows = [(i, None if p is None else bytearray(p.encode())) for i, (p, _) in enumerate(AD_PAYLOADS)]
    df = spark.createDataFrame(rows, "offset bigint, value binary")
    got = {r.offset: (r.reason, r.event_time) for r in parse_ad_messages(df).collect()}
    assert [got[i][0] for i in range(len(AD_PAYLOADS))] == [r for _, r in AD_PAYLOADS]
    assert got[0][1] == 10000 and got[1][1] == 19999


def test_device_windows_follow_event_time(spark):
    # Readings made up for the test: device 1 three times (one late), device 2 once,
    # and a reading whose createdAt cannot be read.
    def line(created, device):
        return f'{{"createdAt":"{created}", "signal":1, "deviceId": {device}}}'

    rows = [
        ("f0", 0, line("2015-01-01 12:15:09", 1)),
        ("f0", 1, line("2015-01-01 12:15:10", 1)),
        ("f0", 2, line("2015-01-01 12:16:00", 2)),
        ("f1", 0, line("2015-01-01 12:15:01", 1)),
        ("f1", 1, line("bad", 2)),
        ("f1", 2, "[1, 2]"),
    ]
    landed = dt.datetime(2015, 1, 1, 12, 20, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(f, n, landed, b) for f, n, b in rows],
                               "file_name string, line_no int, landed_at timestamp, body string")
    counts = devices.window_counts(devices.readings(df), "eventTime")
    got = sorted((r.window_start.strftime("%H:%M:%S"), r.deviceId, r.n) for r in counts.collect())
    assert got == [
        ("12:14:50", 1, 2), ("12:15:00", 1, 3), ("12:15:10", 1, 1), ("12:15:50", 2, 1), ("12:16:00", 2, 1)
    ]
    typed = parse_device_lines(df)
    assert typed.where(~F.col("usable")).count() == 1
    assert typed.where(F.col("usable") & F.col("eventTime").isNull()).count() == 1


@pytest.mark.parametrize(
    "created, expected",
    [
        ("2026-03-02 07:59:58", dt.datetime(2026, 3, 2, 7, 59, 58)),
        ("2026-03-02T07:59:58.250", dt.datetime(2026, 3, 2, 7, 59, 58, 250000)),
        ("03/02/2026 07:59:58", None),
        ("2026-02-30 07:59:58", None),
        ("2026-03-02", None),
    ],
)
def test_created_at_layouts(spark, created, expected):
    body = f'{{"createdAt":"{created}","deviceId":7,"signal":"3"}}'
    df = spark.createDataFrame([("f", 0, None, body)], "file_name string, line_no int, landed_at timestamp, body string")
    row = parse_device_lines(df).first()
    got = row.eventTime
    if got is not None:
        got = got.astimezone(dt.timezone.utc).replace(tzinfo=None) if got.tzinfo else got
    assert got == expected
    assert row.deviceId == 7 and row.signal is None


def test_status_json_writes_nulls_and_utc_millis(spark):
    import json

    from streamtally.plans.feeds import status_json

    # A status made up for the test, with no language and no text.
    created = dt.datetime(2026, 3, 2, 8, 0, 1, 27000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(7, created, "user_x", None, None)],
        "status_id bigint, created_at timestamp, user_handle string, lang string, text string",
    )
    value = json.loads(status_json(df).first().value)
    assert value == {"id": 7, "created_at": "2026-03-02T08:00:01.027Z", "user": "user_x", "lang": None, "text": None}
