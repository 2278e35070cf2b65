"""Streaming forms of the jobs, built on Structured Streaming.

* ``runner``       start a query on a stable checkpoint and wait for it, bounded.
* ``ad_counters``  the ad pipeline: idempotent per-batch counter deltas, a
                   quarantine, clean events, the window registry, compaction into
                   snapshots, and a rebuild from the raw topic.
* ``tick_counts``  per-tick key counts kept by a stream, for trailing windows
                   and cumulative totals, with compaction.
* ``snapshots``    complete-mode results written as whole-table snapshots.
* ``watermarks``   append-mode window counts behind an event-time watermark.
* ``landed``       append-only streams written as tables, and republication.
* ``writers``      a row writer opened and closed per partition and epoch.
* ``batches``      per-batch hooks: user transforms, partition profiles, previews.
* ``state``        keyed state per word: running totals with seeds and idle
                   resets, and user folds.
"""
