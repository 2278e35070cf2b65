"""Influence against the exact solution, and device state over batches in any order."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from streamtally.plans import accounts
from streamtally.session import checkpoint_root
from streamtally.sources.tables import read_table
from streamtally.streaming import device_state
from tests.compare import diff, rows_of_spark
from tests.landing import cut_table, land


def exact(handles: list[str], links: set[tuple[str, str]]) -> np.ndarray:
    place, n = {h: i for i, h in enumerate(handles)}, len(handles)
    passes = np.zeros((n, n))
    for source, target in links:
        passes[place[target], place[source]] = 1
    out = passes.sum(0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_influence(spark, name, request):
    folder = request.getfixturevalue(name)
    rows = read_table(spark, folder, "status_feed").select("status_id", "user_handle", "reply_to_id", "text").distinct().collect()
    handles, author = sorted({r.user_handle for r in rows}), {}
    for r in rows:
        author.setdefault(r.status_id, set()).add(r.user_handle)
    links = {(r.user_handle, v) for r in rows for v in author.get(r.reply_to_id, ())}
    links |= {(r.user_handle, t[1:]) for r in rows for t in (r.text or "").split(" ") if t[:1] == "@" and t[1:] in set(handles)}
    links = {(u, v) for u, v in links if u != v}
    found = {r.user_handle: r for r in accounts.account_influence(spark, folder).collect()}
    expected = exact(handles, links)
    assert sorted(found) == handles and links
    assert np.allclose([found[h].influence for h in handles], expected, rtol=0.01)
    assert all(found[h].pointed_by == sum(v == h for _, v in links) for h in handles[:50])


def test_device_state_does_not_depend_on_the_order_of_files(spark, sf001, tmp_path):
    expected = rows_of_spark(device_state.device_current_state(spark, sf001), ["deviceId", "eventTime", "signal", "landed_at"])
    pieces, root = cut_table(sf001, "device_lines", "landed_at", 3), f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    for i, piece in enumerate((pieces[2], pieces[0])):
        land(str(tmp_path), "device_lines", piece, i)
    device_state.run_current_state(spark, str(tmp_path), root, max_files_per_trigger=1)
    land(str(tmp_path), "device_lines", pieces[1], 2)
    state = device_state.run_current_state(spark, str(tmp_path), root, max_files_per_trigger=1)
    assert diff(rows_of_spark(state, state.columns), expected) == ([], [])
    device_state.CurrentStateSink(root)(spark.read.parquet(f"{tmp_path}/device_lines-002.parquet"), 2)  # a batch written again
    state = device_state.run_current_state(spark, str(tmp_path), root, max_files_per_trigger=1)
    assert diff(rows_of_spark(state, state.columns), expected) == ([], [])
