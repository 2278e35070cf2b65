"""Stream readers over landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import types as T

from streamtally.session import checkpoint_root
from streamtally.sources.streams import json_file_stream, text_line_stream
from streamtally.streaming.landed import run_to_table


def test_text_lines_and_json_files_stream_into_tables(spark, tmp_path):
    text = tmp_path / "text"
    text.mkdir()
    (text / "a.txt").write_text("a b\n\n #x y\n")
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    lines = run_to_table(text_line_stream(spark, str(text)), f"{root}/text")
    assert sorted(r.value for r in lines.collect()) == ["", " #x y", "a b"]

    landed = tmp_path / "json"
    landed.mkdir()
    (landed / "f0.json").write_text('{"createdAt":"2015-01-01 12:15:09","signal":1,"deviceId":1}\n')
    schema = T.StructType(
        [
            T.StructField("createdAt", T.StringType()),
            T.StructField("signal", T.LongType()),
            T.StructField("deviceId", T.LongType()),
        ]
    )
    rows = run_to_table(json_file_stream(spark, str(landed), schema), f"{root}/json").collect()
    assert [(r.createdAt, r.signal, r.deviceId) for r in rows] == [("2015-01-01 12:15:09", 1, 1)]
