"""How visitors move from page to page, and what each page contributes to conversions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.sources.catalog import Catalog

# The steps between this many page categories are solved as one system of equations.
MOST_PAGES = 2000
_NOISE = 1e-9


def _paths(attributed: DataFrame) -> DataFrame:
    """Actions of each session up to and including its first won one; rows without a session form one session."""
    rows = attributed.select("session_id", F.col("session_action_counter").alias("at"), "page_category",
                             F.col("broker_id").isNotNull().alias("won"))
    wins = rows.where("won").groupBy(F.col("session_id").alias("session")).agg(F.min("at").alias("win"))
    return (rows.join(wins, F.col("session_id").eqNullSafe(F.col("session")), "left")
            .where("win is null or at <= win")
            .select("session_id", "at", "page_category", "won", F.col("win").isNotNull().alias("ends_won")))


def page_steps(paths: DataFrame) -> DataFrame:
    """``source, page, target, next_page, steps``: how often each step between pages occurs.

    A source is ``start`` or ``page``, a target ``page``, ``won`` or ``lost``.  Each action meets the one before it under
    their session and position, so a session with very many actions is spread over all tasks.
    """
    page = F.struct("page_category")
    none = F.lit(None).cast(paths.select(page.alias("p")).schema["p"].dataType)
    ends = F.inline(F.array(F.struct(F.col("at").alias("after"), page.alias("here"), none.alias("there"), F.col("won")),
                            F.struct((F.col("at") - 1).alias("after"), none.alias("here"), page.alias("there"), F.lit(False).alias("won"))))
    steps = paths.select("session_id", ends).groupBy("session_id", "after").agg(
        F.max("here").alias("here"), F.max("there").alias("there"), F.max("won").alias("won"))
    target = F.when(F.col("there").isNotNull(), "page").when(F.col("won"), "won").otherwise("lost")
    return steps.groupBy(F.when(F.col("here").isNull(), "start").otherwise("page").alias("source"),
                         F.col("here.page_category").alias("page"), target.alias("target"),
                         F.col("there.page_category").alias("next_page")).agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: list[tuple], pages: list[str | None]) -> list[float | None]:
    """Share of conversions that is lost when every step to a page leads nowhere, for each page.

    A walk that converts through a page first reaches it and then converts from there.  Both chances follow from the
    expected visits between pages, so one inverse serves all pages.
    """
    n = len(pages)
    index = {page: i for i, page in enumerate(pages)}
    counts, won, total = np.zeros((n + 1, n)), np.zeros(n + 1), np.zeros(n + 1)
    for source, page, target, next_page, steps_taken in steps:
        i = n if source == "start" else index[page]
        total[i] += steps_taken
        if target == "page":
            counts[i, index[next_page]] += steps_taken
        elif target == "won":
            won[i] += steps_taken
    chances = counts / total[:, None]
    visits = np.linalg.inv(np.eye(n) - chances[:n])
    converts = visits @ (won[:n] / total[:n])
    overall = chances[n] @ converts
    if not won.any():
        return [None] * n
    effects = (chances[n] @ visits) / visits.diagonal() * converts / overall
    return [float(e) if e >= _NOISE else 0.0 for e in effects]


def page_removal_effect(catalog: Catalog, attributed: DataFrame) -> DataFrame:
    """``page_category, visits, sessions, won_sessions, removal_effect`` of every page on the way of a session.

    The step counts are stored as table ``page_steps``.  More than 2,000 page categories raise ValueError.
    """
    paths = _paths(attributed).checkpoint()
    pages = (paths.groupBy("session_id", "page_category").agg(F.count(F.lit(1)).alias("visits"), F.max("ends_won").alias("ends_won"))
             .groupBy("page_category").agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("sessions"),
                                           F.count_if("ends_won").alias("won_sessions")))
    found = pages.limit(MOST_PAGES + 1).collect()
    if len(found) > MOST_PAGES:
        raise ValueError(f"more than {MOST_PAGES} page categories")
    steps = catalog.write_version(page_steps(paths), "analytics", "page_steps")
    effects = removal_effects([tuple(r) for r in steps.collect()], [r.page_category for r in found]) if found else []
    return attributed.sparkSession.createDataFrame(
        [(*r, e) for r, e in zip(found, effects, strict=True)],
        "page_category string, visits bigint, sessions bigint, won_sessions bigint, removal_effect double")
