"""Cut a landed table into several files, as a stream would receive them."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def copy_table(src: str, dst: str, name: str) -> None:
    pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")


def cut_table(src: str, name: str, time_col: str, parts: int, on_ticks: bool = True) -> list[pa.Table]:
    """Split table ``name`` into ``parts`` pieces in time order.

    With ``on_ticks`` the cuts fall between 2-second ticks, otherwise in the middle of one.
    """
    table = pq.read_table(f"{src}/{name}.parquet")
    table = table.sort_by([(time_col, "ascending")])
    micros = pc.cast(pc.cast(table[time_col], pa.timestamp("us")), pa.int64()).to_pylist()
    ticks = [m // 2_000_000 for m in micros]
    n = len(ticks)
    cuts = []
    for k in range(1, parts):
        i = k * n // parts
        if on_ticks:
            while 0 < i < n and ticks[i] == ticks[i - 1]:
                i += 1
        else:
            while 0 < i < n and ticks[i] != ticks[i - 1]:
                i += 1
            i = min(n, i + 1)
        cuts.append(i)
    bounds = [0] + cuts + [n]
    return [table.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]


def land(dst: str, name: str, piece: pa.Table, index: int) -> str:
    """Write one piece as ``<name>-<index>.parquet`` with a modification time after earlier pieces."""
    path = f"{dst}/{name}-{index:03d}.parquet"
    pq.write_table(piece, path)
    stamp = 1_700_000_000 + index
    os.utime(path, (stamp, stamp))
    return path


def pieces_per_tick(src: str, name: str, time_col: str, ticks: int) -> list[pa.Table]:
    """The rows of the first ``ticks`` 2-second ticks of table ``name``, one table per tick."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by([(time_col, "ascending")])
    micros = pc.cast(pc.cast(table[time_col], pa.timestamp("us")), pa.int64()).to_pylist()
    pieces, start = [], 0
    for i in range(1, len(micros) + 1):
        if i == len(micros) or micros[i] // 2_000_000 != micros[start] // 2_000_000:
            pieces.append(table.slice(start, i - start))
            start = i
            if len(pieces) == ticks:
                break
    return pieces
