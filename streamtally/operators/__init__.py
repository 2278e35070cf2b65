"""Reusable DataFrame operators.

* ``ticks``     the full range of arrival ticks, gaps included.
* ``trailing``  counts over the last n ticks, dense key-by-tick snapshots.
* ``ranking``   top k per group with a deterministic tie-break, and full rankings.
* ``spread``    the rows of every tick over equal partitions.
* ``lookups``   stream-to-table joins: inner, and left with a sentinel.
* ``running``   per-record running totals with seeds and idle resets.
* ``sketches``  approximate distinct counts and heavy hitters.
* ``watermark`` the rows an event-time watermark drops, on a table.
* ``components`` connected components of a table of links.
* ``fold``      user-supplied per-key folds over arrival ticks.
"""
