"""How sessions lead to signups: path lengths, credit of each touch, and matches owed to chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.plans.attribution import attribution_candidates, attribution_winner


def conversion_path_length(attributed: DataFrame) -> DataFrame:
    """Converted sessions by their first page category and the actions before their first win.

    All actions without a session count as one session.
    """
    counter = F.col("session_action_counter")
    sessions = attributed.groupBy("session_id").agg(
        F.min(F.when(F.col("broker_id").isNotNull(), counter)).alias("_win"),
        F.min_by("page_category", counter).alias("first_page_category"))
    return (sessions.where(F.col("_win").isNotNull())
            .groupBy("first_page_category", (F.col("_win") - 1).alias("actions_before"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def touchpoint_credit(actions: DataFrame, signups: DataFrame, attributed: DataFrame) -> DataFrame:
    """Credit of each page category for won signups: first touch, last touch and equal shares.

    The touches of a won signup are the actions that qualify for it, in the sessions that won it.
    Only these pairs are formed, so that busy countries cost no more than their touches.
    """
    rows = attributed.select("conversion_id", "session_id", "created_at", "page_category", "broker_id").checkpoint()
    won = rows.where(F.col("broker_id").isNotNull()).select(
        "broker_id", "session_id").distinct()
    wanted = signups.join(won.select(F.col("broker_id").alias("id")), "id", "left_semi")
    touches = (attribution_candidates(actions, wanted, sessions=won).select("conversion_id", "broker_id")
               .join(rows.drop("broker_id"), "conversion_id")
               .select("broker_id", "page_category", F.struct("created_at", "conversion_id").alias("_at")).checkpoint())
    ends = touches.groupBy("broker_id").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"),
                                            F.count(F.lit(1)).alias("_touches"))
    return touches.join(ends, "broker_id").groupBy("page_category").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(F.col("_at") == F.col("_first")).alias("first_touch"),
        F.count_if(F.col("_at") == F.col("_last")).alias("last_touch"),
        F.sum(1 / F.col("_touches")).alias("equal_share"))


def chance_match_baseline(actions: DataFrame, signups: DataFrame, days: int = 7) -> DataFrame:
    """Signups won per country, and how many would be won if signups had nothing to do with actions.

    The attribution is repeated with all signups moved some days earlier and later; what still matches
    then does so by chance.
    """
    acts = actions.select("id", "country_name", "created_at").checkpoint()
    counts = acts.select("country_name").distinct().select("country_name", F.lit(0).alias("_real"), F.lit(0).alias("_chance"))
    for shift in (0, -days, days):
        moved = signups.withColumn("timestamp", F.col("timestamp") + F.expr(f"INTERVAL '{shift}' DAY"))
        won = (attribution_winner(acts, moved).where(F.col("broker_id").isNotNull())
               .join(acts.select(F.col("id").alias("conversion_id"), "country_name"), "conversion_id")
               .groupBy("country_name").agg(F.count_distinct("broker_id").alias("_n")))
        real = shift == 0
        counts = counts.union(won.select("country_name", F.col("_n") * int(real), F.col("_n") * int(not real)))
    return (counts.groupBy("country_name")
            .agg(F.sum("_real").alias("signups_won"), (F.sum("_chance") / 2).alias("won_by_chance"))
            .withColumn("chance_share", F.when(F.col("signups_won") > 0, F.col("won_by_chance") / F.col("signups_won"))))
