"""Word counts over a text topic, in each of their meanings.

Every message is one line of space-separated words; the value is decoded as UTF-8
(null or invalid bytes give no words) and split at single spaces (see
``functions.text``). Words are kept exactly as written. Arrival ticks are 2-second
intervals of the broker time. "Count by key" then means one of:

=================  ======================  ==========================  ==================
job                counts over             reports                     an idle word
=================  ======================  ==========================  ==================
per batch          this tick               words of the tick           is absent
trailing 60 s      the last 30 ticks       words in the window         vanishes
trailing zeros     the last 300 ticks      every word seen so far      falls to 0
running            all time                every word, final table     keeps its total
cumulative         all time, per tick      every word seen so far      keeps its total
per record         all time (or until      one row per occurrence      emits nothing
                   an idle reset)
=================  ======================  ==========================  ==================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import tokens, utf8_text
from streamtally.functions.time import tick_of
from streamtally.operators.fold import fold_per_key, running_sum
from streamtally.operators.lookups import join_static
from streamtally.operators.ranking import rank_within
from streamtally.operators.running import idle_resets, running_totals
from streamtally.operators.spread import spread_report, spread_ticks
from streamtally.operators.ticks import tick_bounds
from streamtally.operators.trailing import count_per_tick, dense_running_sum, trailing_window
from streamtally.session import use_utc
from streamtally.sources.lookup import parse_lookup_lines
from streamtally.sources.tables import read_table

KEY = ["topic", "partition", "offset"]
# Trailing windows of 60 s and 10 min (in 2-second ticks), the 60 s idle limit
# of per-word state, and the partitions a batch is spread over.
TRAILING_TICKS = 30
LONG_TRAILING_TICKS = 300
IDLE_TICKS = 30
PARTITIONS = 5


def text_lines(messages: DataFrame) -> DataFrame:
    """Messages with ``tick`` and ``line`` (the value as UTF-8 text, or null)."""
    return messages.withColumn("tick", tick_of("broker_ts")).withColumn("line", utf8_text("value"))


def occurrences(lines: DataFrame) -> DataFrame:
    """One row per token: message identity, ``broker_ts``, ``tick``, ``pos``, ``word``."""
    return lines.select(
        *KEY, "broker_ts", "tick", F.posexplode(tokens("line")).alias("pos", "word")
    )


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "text_messages")


def _words(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines = text_lines(_messages(spark, folder))
    return lines, occurrences(lines)


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    _, occ = _words(spark, folder)
    return occ.select(*KEY, "pos", "tick", F.col("word").alias("token"))


def per_batch_counts(occ: DataFrame) -> DataFrame:
    """``(tick, word, n)``: occurrences of each word within each tick."""
    return count_per_tick(occ, ["word"]).select("tick", "word", "n")


def word_count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each 2-second arrival tick."""
    _, occ = _words(spark, folder)
    return per_batch_counts(occ)


def word_count_repartitioned(
    spark: SparkSession, folder: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Per-tick word counts after spreading the lines of each tick evenly over ``partitions``,
    which ``batch_partition_profile`` reports."""
    lines = spread_ticks(text_lines(_messages(spark, folder)), partitions)
    return per_batch_counts(occurrences(lines))


def batch_partition_profile(
    spark: SparkSession, folder: str, partitions: int = PARTITIONS
) -> DataFrame:
    """For every tick, the partitions its lines are spread over and how many lines these hold."""
    return spread_report(spread_ticks(text_lines(_messages(spark, folder)).select("tick"), partitions))


def batch_preview(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` of each tick's word counts, as a console preview shows them."""
    _, occ = _words(spark, folder)
    ranked = rank_within(per_batch_counts(occ), ["tick"], "n", "word", rows)
    return ranked.select("tick", "word", "n")


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """All-time occurrences of every word."""
    _, occ = _words(spark, folder)
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """At every tick, every word seen so far with its all-time total."""
    lines, occ = _words(spark, folder)
    _, last = tick_bounds(lines)
    dense = dense_running_sum(per_batch_counts(occ), ["word"], last, out_col="total")
    return dense.select("tick", "word", "total")


def word_count_trailing_60s(spark: SparkSession, folder: str) -> DataFrame:
    """At every tick, each word's occurrences over the last 30 ticks; idle words vanish."""
    lines, occ = _words(spark, folder)
    _, last = tick_bounds(lines)
    return trailing_window(per_batch_counts(occ), ["word"], TRAILING_TICKS, last).select(
        "tick", "word", "n"
    )


def word_count_trailing_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """At every tick, each word's occurrences over the last 300 ticks, kept at 0 when idle."""
    lines, occ = _words(spark, folder)
    _, last = tick_bounds(lines)
    dense = dense_running_sum(per_batch_counts(occ), ["word"], last, length=LONG_TRAILING_TICKS)
    return dense.select("tick", "word", "n")


ORDER = ["broker_ts", "partition", "offset", "pos"]


def word_state_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """For every occurrence, the word's running total up to and including it."""
    _, occ = _words(spark, folder)
    totals = running_totals(occ, "word", ORDER)
    return totals.select(*KEY, "pos", "tick", "word", "total")


def word_state_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Per-occurrence running totals that start from a table of seed counts."""
    _, occ = _words(spark, folder)
    seeds = read_table(spark, folder, "initial_counts")
    totals = running_totals(occ, "word", ORDER, seeds=seeds)
    return totals.select(*KEY, "pos", "tick", "word", "total")


def word_count_record_state(
    spark: SparkSession, folder: str, idle_ticks: int = IDLE_TICKS
) -> DataFrame:
    """Per-occurrence running totals from seed counts, forgetting words idle for
    more than ``idle_ticks`` (60 seconds)."""
    lines, occ = _words(spark, folder)
    first, _ = tick_bounds(lines)
    seeds = read_table(spark, folder, "initial_counts")
    totals = running_totals(
        occ, "word", ORDER, seeds=seeds, idle_ticks=idle_ticks, seed_tick=first
    )
    return totals.select(*KEY, "pos", "tick", "word", "total")


def word_state_resets(spark: SparkSession, folder: str, idle_ticks: int = IDLE_TICKS) -> DataFrame:
    """Moments when a word's running count restarts after an idle gap."""
    _, occ = _words(spark, folder)
    return idle_resets(occ, "word", idle_ticks).select("word", "tick", "previous_tick", "lost_total")


def word_count_custom_fold(
    spark: SparkSession,
    folder: str,
    fold: Callable[[object, object], object] = running_sum,
    state_type: str = "bigint",
) -> DataFrame:
    """Fold each word's per-tick count into its state with ``fold``; emit the new
    state of every word touched in a tick."""
    _, occ = _words(spark, folder)
    return fold_per_key(occ, "word", fold=fold, state_type=state_type).select("tick", "word", "state")


def enriched_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tick word counts joined to the comma-separated label lookup; words
    without a label are dropped, a word on several lines gives several rows."""
    _, occ = _words(spark, folder)
    labels, _ = parse_lookup_lines(read_table(spark, folder, "lookup_lines"))
    joined = join_static(per_batch_counts(occ), labels, "word")
    return joined.select("tick", "word", "line_no", "n", "label")
