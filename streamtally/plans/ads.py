"""Ad event jobs: views per campaign and 10-second event-time window.

Raw topic messages carry JSON ad events. A message is *valid* when it is one JSON
object with the seven fields ``user_id, page_id, ad_id, ad_type, event_type,
event_time, ip_address`` as non-null strings or numbers and an integer
``event_time`` (epoch milliseconds); invalid messages are quarantined with a
reason. A *view* is a valid event whose ``event_type`` is exactly ``view``. Each
view joins the ad-to-campaign lookup (a miss keeps the view under ``UNKNOWN``)
and falls into the window ``10000 * (event_time div 10000)``.

Every message counts: re-sent copies, the retry topic and late events included.
Aggregates are computed per ad first and joined to the lookup afterwards, so the
join sees one row per (ad, window) and a hot ad never floods one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.payloads import AD_FIELDS, parse_ad_messages
from streamtally.functions.time import epoch_millis, epoch_window_start, tick_of
from streamtally.operators.lookups import UNKNOWN, join_as_of, join_with_default
from streamtally.operators.sketches import merged_estimate, sketch_per_group
from streamtally.operators.ticks import tick_range
from streamtally.operators.watermark import watermark_per_tick
from streamtally.session import use_utc
from streamtally.sources.kept import keep
from streamtally.sources.tables import read_table

# Ad windows are 10 seconds of event time; only this exact event type is a view.
WINDOW_MS = 10000
VIEW = "view"
KEY = ["topic", "partition", "offset"]


# ---------------------------------------------------------------- inputs


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``tick``, ``reason`` and its typed fields."""
    return parse_ad_messages(messages).withColumn("tick", tick_of("broker_ts"))


def valid_events(messages: DataFrame) -> DataFrame:
    """Messages that parse into the seven event fields."""
    return parsed_messages(messages).where(F.col("reason").isNull())


def view_events(messages: DataFrame) -> DataFrame:
    """Valid events whose type is exactly ``view``, with their window."""
    return (
        valid_events(messages)
        .where(F.col("event_type") == VIEW)
        .withColumn("window_time", epoch_window_start("event_time", WINDOW_MS))
    )


def _load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, folder, "ad_messages"), read_table(spark, folder, "ad_campaigns")


def campaign_of(per_ad: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach ``campaign_id`` to rows keyed by ``ad_id``; misses become ``UNKNOWN``.

    If the lookup tells from which arrival tick on an ad has its campaign (``since_tick``),
    rows take the campaign of their own ``tick``.
    """
    if "since_tick" in campaigns.columns:
        return join_as_of(per_ad, campaigns, "ad_id", "campaign_id", "tick", "since_tick", UNKNOWN)
    return join_with_default(per_ad, campaigns, "ad_id", "campaign_id", UNKNOWN)


# ---------------------------------------------------------------- parsing


def events_parsed(messages: DataFrame) -> DataFrame:
    """Valid messages as their identity, arrival time and seven typed fields."""
    return valid_events(messages).select(*KEY, "broker_ts", *AD_FIELDS)


def rejects(messages: DataFrame) -> DataFrame:
    """Invalid messages with their raw value and the reason."""
    return parsed_messages(messages).where(F.col("reason").isNotNull()).select(
        *KEY, "broker_ts", "value", "reason"
    )


def ad_events_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid ad message as its seven typed fields, keyed by topic, partition, offset."""
    messages, _ = _load(spark, folder)
    return events_parsed(messages)


def ad_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ad messages that cannot be parsed, with the raw value and the reason."""
    messages, _ = _load(spark, folder)
    return rejects(messages)


def ad_view_events(spark: SparkSession, folder: str) -> DataFrame:
    """View events projected to their identity, ad id and event time."""
    messages, _ = _load(spark, folder)
    return view_events(messages).select(*KEY, "ad_id", "event_time")


def ad_views_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every view with its campaign (``UNKNOWN`` on a miss) and window."""
    messages, campaigns = _load(spark, folder)
    views = view_events(messages).select(*KEY, "ad_id", "event_time", "window_time")
    return campaign_of(views, campaigns).select(
        *KEY, "ad_id", "event_time", "campaign_id", "window_time"
    )


# ---------------------------------------------------------------- counts


def campaign_window_counts(views: DataFrame, campaigns: DataFrame, by_tick: bool = False) -> DataFrame:
    """``([tick,] campaign_id, window_time, n)``: views per campaign window."""
    keys = (["tick"] if by_tick else []) + ["window_time"]
    per_ad = views.groupBy("ad_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    return campaign_of(per_ad, campaigns).groupBy(*keys[:-1], "campaign_id", "window_time").agg(
        F.sum("n").alias("n")
    )


def campaign_views_table(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``(campaign_id, window_time, seen_count)`` over a whole table of messages."""
    counts = campaign_window_counts(view_events(messages), campaigns)
    return counts.select("campaign_id", "window_time", F.col("n").alias("seen_count"))


def ad_batch_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per arrival tick, campaign and window, as each batch writes them."""
    messages, campaigns = _load(spark, folder)
    counts = campaign_window_counts(view_events(messages), campaigns, by_tick=True)
    return counts.select("tick", "campaign_id", "window_time", "n")


def ad_campaign_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events of every type per campaign and window, types exactly as given."""
    messages, campaigns = _load(spark, folder)
    events = valid_events(messages).withColumn(
        "window_time", epoch_window_start("event_time", WINDOW_MS)
    )
    per_ad = events.groupBy("ad_id", "window_time", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        campaign_of(per_ad, campaigns)
        .groupBy("campaign_id", "window_time", "event_type")
        .agg(F.sum("n").alias("n"))
    )


def ad_groups_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-window groups written by each arrival tick, 0 for ticks without views."""
    messages, campaigns = _load(spark, folder)
    per_ad = view_events(messages).select("tick", "ad_id", "window_time").distinct()
    groups = (
        campaign_of(per_ad, campaigns)
        .select("tick", "campaign_id", "window_time")
        .distinct()
        .groupBy("tick")
        .agg(F.count(F.lit(1)).alias("groups"))
    )
    ticks = tick_range(messages.select(tick_of("broker_ts").alias("tick")))
    return ticks.join(groups, on="tick", how="left").select(
        "tick", F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups")
    )


def ad_counter_history(spark: SparkSession, folder: str) -> DataFrame:
    """After each tick, the running seen count of every window that tick touched."""
    messages, campaigns = _load(spark, folder)
    per_tick = campaign_window_counts(view_events(messages), campaigns, by_tick=True)
    w = (
        Window.partitionBy("campaign_id", "window_time")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_tick.select(
        "tick",
        "campaign_id",
        "window_time",
        F.col("n").alias("added"),
        F.sum("n").over(w).alias("seen_count"),
    )


def _uuid_text(text):
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def window_id(campaign_id, window_time):
    """Stable id of a campaign window: a hash of its key, so replays agree."""
    return _uuid_text(F.concat_ws("/", F.lit("window"), campaign_id, window_time.cast("string")))


def list_id(campaign_id):
    """Stable id of a campaign's window list."""
    return _uuid_text(F.concat_ws("/", F.lit("windows"), campaign_id))


def registry_from_first_ticks(first_ticks: DataFrame) -> DataFrame:
    """Order each campaign's windows newest sighting first and give them ids.

    ``first_ticks`` holds ``(campaign_id, window_time, first_tick)``.
    """
    w = Window.partitionBy("campaign_id").orderBy(
        F.col("first_tick").desc(), F.col("window_time").desc()
    )
    return first_ticks.select(
        "campaign_id",
        "window_time",
        "first_tick",
        F.row_number().over(w).cast("bigint").alias("position"),
        window_id(F.col("campaign_id"), F.col("window_time")).alias("window_id"),
        list_id(F.col("campaign_id")).alias("list_id"),
    )


def ad_window_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's windows in order of first sighting, newest first, with stable ids."""
    messages, campaigns = _load(spark, folder)
    per_ad = view_events(messages).groupBy("ad_id", "window_time").agg(
        F.min("tick").alias("first_tick")
    )
    first = campaign_of(per_ad, campaigns).groupBy("campaign_id", "window_time").agg(
        F.min("first_tick").alias("first_tick")
    )
    return registry_from_first_ticks(first)


def ad_window_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long after a window closed its last view arrived (negative if before)."""
    messages, campaigns = _load(spark, folder)
    per_ad = view_events(messages).groupBy("ad_id", "window_time").agg(
        F.max("broker_ts").alias("last_arrival")
    )
    last = campaign_of(per_ad, campaigns).groupBy("campaign_id", "window_time").agg(
        F.max("last_arrival").alias("last_arrival")
    )
    return last.select(
        "campaign_id",
        "window_time",
        "last_arrival",
        (epoch_millis("last_arrival") - (F.col("window_time") + WINDOW_MS)).alias("latency_ms"),
    )


def ad_late_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views that arrived after their window had ended, per campaign window."""
    messages, campaigns = _load(spark, folder)
    delay = epoch_millis("broker_ts") - (F.col("window_time") + WINDOW_MS)
    late = view_events(messages).where(delay >= 0).withColumn("_delay", delay)
    per_ad = late.groupBy("ad_id", "window_time").agg(
        F.count(F.lit(1)).alias("late_count"), F.max("_delay").alias("max_delay_ms")
    )
    return (
        campaign_of(per_ad, campaigns)
        .groupBy("campaign_id", "window_time")
        .agg(F.sum("late_count").alias("late_count"), F.max("max_delay_ms").alias("max_delay_ms"))
    )


def ad_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Ad ids whose views found no campaign, with counts and first and last arrival."""
    messages, campaigns = _load(spark, folder)
    per_ad = view_events(messages).groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("broker_ts").alias("first_arrival"),
        F.max("broker_ts").alias("last_arrival"),
    )
    return per_ad.join(campaigns.select("ad_id"), on="ad_id", how="left_anti")


def ad_campaign_views_watermarked(
    spark: SparkSession, folder: str, delay_ms: int = 60000
) -> DataFrame:
    """Views per campaign window, dropping views behind an event-time watermark.

    The watermark at tick t is the greatest event time of views in earlier ticks
    minus ``delay_ms``; a view whose window ended at or before it is dropped.
    """
    messages, campaigns = _load(spark, folder)
    # One pass over the parsed views gives both the counts and each tick's
    # greatest event time, from which the watermark is derived.
    per_ad = view_events(messages).groupBy("tick", "ad_id", "window_time").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("_latest")
    )
    marks = watermark_per_tick(per_ad, "_latest")
    kept = per_ad.join(marks, on="tick", how="left").where(
        F.col("watermark_base").isNull()
        | (F.col("window_time") + WINDOW_MS > F.col("watermark_base") - delay_ms)
    )
    return (
        campaign_of(kept, campaigns)
        .groupBy("campaign_id", "window_time")
        .agg(F.sum("n").alias("seen_count"))
    )


def ad_distinct_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct viewers per campaign window, from mergeable sketches."""
    messages, campaigns = _load(spark, folder)
    per_ad = sketch_per_group(view_events(messages), ["ad_id", "window_time"], "user_id")
    est = merged_estimate(campaign_of(per_ad, campaigns), ["campaign_id", "window_time"])
    return est.select(
        "campaign_id", "window_time", F.greatest(F.col("estimate"), F.lit(1.0)).alias("users_estimate")
    )


def ad_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected ad messages per topic and reason, with first and last arrival: the
    quarantine at a glance, to tell a producer bug from occasional noise."""
    messages, _ = _load(spark, folder)
    return (
        rejects(messages)
        .groupBy("topic", "reason")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("broker_ts").alias("first_arrival"),
            F.max("broker_ts").alias("last_arrival"),
        )
    )


def ad_user_sessions(spark: SparkSession, folder: str, idle_ms: int = 600_000) -> DataFrame:
    """Each user's events in sessions; a pause of ``idle_ms`` or more starts a new one.
    Events that were sent again count once.

    Events of a user within the same ``idle_ms`` are always of one session. They are aggregated
    first, so a very busy user is one row for each such span, not a task full of events.
    """
    events = valid_events(_load(spark, folder)[0]).select(*AD_FIELDS).distinct()
    span = F.floor(F.col("event_time") / idle_ms).alias("span")
    per_ad = events.groupBy("user_id", span, "ad_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == VIEW).alias("views"), F.count_if(F.col("event_type") == "click").alias("clicks"),
    )
    spans = per_ad.groupBy("user_id", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.collect_list("ad_id").alias("ads"),
    )
    by_time = Window.partitionBy("user_id").orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= idle_ms, F.lit(True)).cast("int")
    numbered = spans.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_time))
    # Counts go with one of the span's ads, so that each is summed once while ads are made distinct.
    counted = [F.when(F.col("at") == 0, F.col(c)).otherwise(0).alias(c) for c in ("events", "views", "clicks")]
    each = numbered.select("*", F.posexplode("ads").alias("at", "ad_id")).select("user_id", "session", "ad_id", "first", "last", *counted)
    sums = [F.sum(c).alias(c) for c in ("events", "views", "clicks")]
    per_session_ad = each.groupBy("user_id", "session", "ad_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)
    return (
        per_session_ad.groupBy("user_id", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *sums, F.count("*").alias("ads"))
        .drop("session")
    )


def ad_click_attribution(spark: SparkSession, folder: str, within_ms: int = 1_800_000) -> DataFrame:
    """Every click with the same user's latest view of the ad in the half hour before it.
    Clicks that were sent again count once; a view may arrive after its click.

    Views are looked up within the click's minute first, then among the last views of earlier
    minutes, so the events of a very busy user and ad are sorted minute by minute.
    """
    messages, campaigns = _load(spark, folder)
    events = valid_events(messages).where(F.col("event_type").isin(VIEW, "click"))
    minute = F.floor(F.col("event_time") / 60_000).alias("minute")
    events = keep(events.select("user_id", "ad_id", minute, "event_type", "event_time").distinct(), "views-and-clicks")
    viewed = F.max(F.when(F.col("event_type") == VIEW, F.col("event_time")))
    pair = ["user_id", "ad_id"]
    earlier = Window.partitionBy(*pair).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)  # a row per minute
    minutes = events.groupBy(*pair, "minute").agg(viewed.alias("last")).withColumn("before", F.max("last").over(earlier))
    so_far = Window.partitionBy(*pair, "minute").orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0)
    clicks = events.withColumn("same_minute", viewed.over(so_far)).where(F.col("event_type") == "click")
    clicks = clicks.join(minutes.select(*pair, "minute", "before"), [*pair, "minute"])
    latest = F.coalesce("same_minute", "before")
    clicks = clicks.withColumn("view_time", F.when(latest >= F.col("event_time") - within_ms, latest))
    return campaign_of(clicks, campaigns).select(
        "user_id", "ad_id", F.col("event_time").alias("click_time"), "view_time", "campaign_id"
    )


def ad_campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """Views, clicks, purchases and viewers of every ad, of every campaign (``ad_id`` null) and of
    all together (both null). Events that were sent again count once.

    Events are counted per ad and user first. The three levels are then rows of one aggregation,
    in which each user counts once at each level.
    """
    messages, campaigns = _load(spark, folder)
    kinds = {"views": VIEW, "clicks": "click", "purchases": "purchase"}
    events = valid_events(messages).where(F.col("event_type").isin(*kinds.values())).select(*AD_FIELDS).distinct()
    per_user = events.groupBy("ad_id", "user_id").agg(*(F.count_if(F.col("event_type") == k).alias(n) for n, k in kinds.items()))
    none = F.lit(None).cast("string")
    levels = F.array(*(F.struct(c.alias("campaign"), a.alias("ad")) for c, a in (
        (F.col("campaign_id"), F.col("ad_id")), (F.col("campaign_id"), none), (none, none))))
    rows = campaign_of(per_user, campaigns).select("user_id", *kinds, F.inline(levels))
    users = rows.groupBy("campaign", "ad", "user_id").agg(*(F.sum(n).alias(n) for n in kinds))
    return users.groupBy(F.col("campaign").alias("campaign_id"), F.col("ad").alias("ad_id")).agg(
        *(F.sum(n).alias(n) for n in kinds), F.count_if(F.col("views") > 0).alias("users")
    )


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every two campaigns, how many users viewed ads of both, beside their own audiences.

    A user is one row per campaign before users are paired with themselves, so the number of pairs
    depends on the campaigns that users saw, not on their views.
    """
    messages, campaigns = _load(spark, folder)
    seen = view_events(messages).select("ad_id", "user_id").distinct()
    audience = keep(seen.join(campaigns, "ad_id").select("campaign_id", "user_id").distinct(), "campaign-audiences")
    sizes = audience.groupBy("campaign_id").agg(F.count("*").alias("users"))
    a, b = (audience.select("user_id", F.col("campaign_id").alias(f"campaign_{x}")) for x in "ab")
    shared = a.join(b, "user_id").where("campaign_a < campaign_b").groupBy("campaign_a", "campaign_b").agg(F.count("*").alias("shared_users"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("campaign_id").alias(f"campaign_{x}"), F.col("users").alias(f"users_{x}")), f"campaign_{x}")
    return shared.select("campaign_a", "campaign_b", "users_a", "users_b", "shared_users")
