"""Influence of accounts: who is mentioned or answered by accounts that are influential themselves.

Every account points to the accounts whose statuses it answers or whose handles it mentions. It
passes 85 % of its influence on to them in equal parts; the rest, and what accounts that
point to none would pass on, is spread over all. The scores that this leaves unchanged are found by
applying the rule again and again, which converges whatever the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import tokens
from streamtally.session import use_utc
from streamtally.sources.kept import keep
from streamtally.sources.tables import read_table

PASSED_ON = 0.85
#: Scores are final once none changes by more than this share; what is still missing is under six times that.
SETTLED = 0.001
MAX_ROUNDS = 200


def links(statuses: DataFrame) -> DataFrame:
    """``(source, target)``: each account with the other accounts that it answers or mentions, once."""
    rows = statuses.select("status_id", "user_handle", "reply_to_id", "text").distinct()
    authors = rows.select(F.col("status_id").alias("reply_to_id"), F.col("user_handle").alias("target")).distinct()
    answers = rows.join(authors, "reply_to_id").select(F.col("user_handle").alias("source"), "target")
    named = rows.select(F.col("user_handle").alias("source"), F.explode(tokens("text")).alias("token")).where("startswith(token, '@')").distinct()
    accounts = rows.select(F.col("user_handle").alias("target")).distinct()
    mentions = named.select("source", F.substring("token", 2, 1 << 30).alias("target")).join(accounts, "target", "left_semi")
    return answers.unionByName(mentions).where("source <> target").distinct()


def influence(accounts: DataFrame, pointing: DataFrame) -> DataFrame:
    """``(user_handle, pointed_by, influence)`` for every row of ``accounts`` (``user_handle``, unique),
    given the links between them. Influence adds up to 1."""
    pointing = keep(pointing, "account-links")
    sizes = {
        "out": pointing.groupBy("source").agg(F.count("*").alias("out")),
        "pointed_by": pointing.groupBy("target").agg(F.count("*").alias("pointed_by")),
    }
    every = accounts.select("user_handle")
    for name, ends in sizes.items():
        end = ends.columns[0]
        every = every.join(ends, F.col("user_handle") == F.col(end), "left").drop(end).withColumn(name, F.coalesce(name, F.lit(0)))
    every = keep(every, "accounts")
    n = every.count()
    scores = every.withColumn("influence", F.lit(1.0 / max(n, 1)))
    for _ in range(MAX_ROUNDS):
        share = (F.col("influence") / F.greatest("out", F.lit(1))).alias("share")
        shares = pointing.join(scores.select(F.col("user_handle").alias("source"), share), "source")
        passed = shares.groupBy("target").agg(F.sum("share").alias("passed"))
        idle = scores.where("out = 0").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).scalar()
        new = (1 - PASSED_ON) / max(n, 1) + PASSED_ON * (F.coalesce("passed", F.lit(0.0)) + idle / max(n, 1))
        scores = keep(
            scores.withColumnRenamed("influence", "before").join(passed, F.col("user_handle") == F.col("target"), "left")
            .select("user_handle", "out", "pointed_by", new.alias("influence"), (F.abs(new - F.col("before")) / new).alias("change")),
            "account-influence",
        )
        change = scores.agg(F.max("change")).first()[0]
        if change is None or change <= SETTLED:
            return scores.select("user_handle", F.col("pointed_by").cast("bigint").alias("pointed_by"), "influence")
    raise RuntimeError(f"influence did not settle in {MAX_ROUNDS} rounds")


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every account of the status feed with its influence and the number of accounts pointing to it."""
    use_utc(spark)
    statuses = read_table(spark, folder, "status_feed")
    return influence(statuses.select("user_handle").distinct(), links(statuses))
