"""streamtally: counting and enriching event streams with Spark DataFrames.

The library turns landed topic messages, device files, social statuses and broker
messages into counts: ad views per campaign and event-time window, trending hashtags,
device activity in sliding windows, word counts in six different meanings of
"count by key", and stream-to-table lookups.

Every job has a table form, a function of DataFrames that treats the arrival time
as a column (``tick``), and most have a streaming form built on Structured Streaming
that produces the same rows batch by batch.

Subpackages:

* ``functions``  column expressions: UTF-8 text, tokenising, ticks, JSON parsing.
* ``sources``    readers for the landed tables, as batch tables or streams.
* ``operators``  reusable DataFrame operators: trailing windows, running totals,
                 ranking, lookups, sketches, watermarks.
* ``plans``      the end-to-end jobs, one function per job taking (spark, folder).
* ``streaming``  streaming forms: idempotent counter sinks, keyed state, row writers.
"""

__version__ = "0.1.0"
