"""Attribution of website actions to signups and the wide attributed table.

Rules
-----
* A pair (action, signup) qualifies when the action's country equals the
  signup's residency or IP country, the signup is strictly later, and at most
  120 minute boundaries lie between them (so delays just under 121 minutes
  still count).
* First match: each action takes its qualifying signup with the smallest gap
  (ties: smallest signup id).
* Winner pick: a signup stays only with the action(s) of the smallest gap
  among those that picked it; the others lose their attribution.
* Session counters number a session's actions in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions import times as TM
from trailmark.functions.scores import score_bucket
from trailmark.operators.asof import dense_keys, interval_pairs, next_within
from trailmark.operators.ranking import number_within_groups
from trailmark.operators.winners import closest_per_group
from trailmark.plans.typed import page_lookup

MAX_MINUTES = 120
# Actions of one country within two hours that one task should sort.
MOST_ACTIONS_IN_A_BUCKET = 1_000_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_LAST = 9_223_372_036_854_775_807

SIGNUP_DETAIL = ("broker_id", "broker_timestamp", "broker_country_residency",
                 "broker_ip_country", "important_score")
MATCH = ("broker_id", "broker_timestamp", "conversion_seconds")
FIRST_MATCH = ("id", "session_id", "created_at", *MATCH)


def _signup_keys(signups: DataFrame) -> DataFrame:
    """Signups with a time, once per distinct country they can match by."""
    us = TM.epoch_micros(F.col("timestamp"))
    return (signups.where(F.col("timestamp").isNotNull())
            .select(F.explode(F.array_distinct(F.array("country_residency", "ip_country"))).alias("_k"),
                    us.alias("_t"), TM.floor_div(us, MICROS_PER_MINUTE).alias("_tick"),
                    F.col("id").alias("broker_id"), F.col("timestamp").alias("broker_timestamp"))
            .where(F.col("_k").isNotNull()))


def _gap_seconds(signup_us: Column, action_us: Column) -> Column:
    """Second boundaries crossed from the action to the signup."""
    return TM.floor_div(signup_us, MICROS_PER_SECOND) - TM.floor_div(action_us, MICROS_PER_SECOND)


def _session_key(sessions: DataFrame | None) -> Column:
    """The country ``_k`` to match by, with the session before it if matches stay within given sessions."""
    if sessions is None:
        return F.col("_k")
    session = F.coalesce(F.col("session_id").cast("string"), F.lit(""))
    return F.concat(session, F.lit("/"), F.col("_k")).alias("_k")


def attribution_candidates(actions: DataFrame, signups: DataFrame, split: int | dict[str, int] = 1,
                           sessions: DataFrame | None = None) -> DataFrame:
    """Every qualifying (action, signup) pair, once per pair.

    With ``sessions`` (``broker_id, session_id``, no row twice) a signup pairs only with actions of the sessions
    given for it; NULL is one session.  The session is then part of the join key, so that other pairs never form.
    """
    us = TM.epoch_micros(F.col("created_at"))
    a = actions.select("*", F.col("country_name").alias("_k")).select(
        F.col("id").alias("conversion_id"), _session_key(sessions), us.alias("_aus"),
        TM.floor_div(us, MICROS_PER_MINUTE).alias("_atick"))
    s = _signup_keys(signups)
    s = (s if sessions is None else s.join(sessions, "broker_id")).select(
        _session_key(sessions), F.col("_t").alias("_sus"), F.col("_tick").alias("_stick"),
        "broker_id", "broker_timestamp")
    pairs = interval_pairs(a, s, key="_k", left_tick="_atick", right_tick="_stick",
                           max_ticks=MAX_MINUTES, split=split)
    return (pairs.where(F.col("_sus") > F.col("_aus"))
            .select("conversion_id", "broker_id", "broker_timestamp",
                    _gap_seconds(F.col("_sus"), F.col("_aus")).alias("conversion_seconds")))


def dense_countries(actions: DataFrame, most_rows: int = MOST_ACTIONS_IN_A_BUCKET) -> dict[str, int]:
    """The ``split`` of the matches below for countries with very many actions at a time.

    This is a pass of its own over the actions, meant for tables that are stored.
    """
    minute = TM.floor_div(TM.epoch_micros(F.col("created_at")), MICROS_PER_MINUTE)
    return dense_keys(actions.select("country_name", minute.alias("_tick")), key="country_name", tick="_tick",
                      max_ticks=MAX_MINUTES, most_rows=most_rows)


def first_match(actions: DataFrame, signups: DataFrame, split: int | dict[str, int] = 1,
                contenders: bool = False) -> DataFrame:
    """Typed actions (all columns kept) with their first qualifying signup.

    Adds ``broker_id``, ``broker_timestamp`` and ``conversion_seconds`` (0 when
    unmatched).  Linear: one ordered window per (country, time bucket).  Signups are copied
    into several buckets, so only their key and time go along; times travel as one number.

    With ``contenders``, for the winner pick alone, an action loses its signup at once if another one of its country and
    time bucket is closer to it: its signup columns and gap are NULL.  Most matched actions then need no comparison later.
    """
    us = TM.epoch_micros(F.col("created_at"))
    left = actions.withColumn("_t", us).drop("created_at")
    right = _signup_keys(signups).select(F.col("_k").alias("country_name"), "_t", "broker_id",
                                         F.struct("broker_id", F.col("_t").alias("at")).alias("_signup"))
    m = next_within(left, right, key="country_name", time="_t", tick=MICROS_PER_MINUTE, max_ticks=MAX_MINUTES,
                    tie="broker_id", carry="_signup", out="_won", split=split, closest="_closest" if contenders else None)
    own = {"created_at": TM.from_epoch_micros(F.col("_t"))}
    matched = F.col("_won").isNotNull()
    stays = _gap_seconds(F.col("_closest"), F.col("_t")) == 0 if contenders else F.lit(True)
    return m.select(
        *[own.get(c, F.col(c)).alias(c) for c in actions.columns],
        F.when(stays, F.col("_won.broker_id")).alias("broker_id"),
        F.when(stays, TM.from_epoch_micros(F.col("_won.at"))).alias("broker_timestamp"),
        F.when(matched & stays, _gap_seconds(F.col("_won.at"), F.col("_t")))
        .when(~matched, F.lit(0).cast("bigint")).alias("conversion_seconds"))


def attribution_first_match(actions: DataFrame, signups: DataFrame, split: int | dict[str, int] = 1) -> DataFrame:
    """conversion_id, broker_id, broker_timestamp, conversion_seconds per action."""
    return first_match(actions.select("id", "country_name", "created_at"), signups, split) \
        .select(F.col("id").alias("conversion_id"), "broker_id", "broker_timestamp",
                "conversion_seconds")


def pick_winners(first: DataFrame, signups: DataFrame | None = None) -> DataFrame:
    """Winner pick over first matches (one row per action kept).

    Winners keep their signup and gap, get ``is_converted`` true and
    ``conversion_mapped_count`` = number of winners of the signup; losers get
    NULL signup columns, gap and flag, and count 0; unmatched actions keep gap
    0, flag false and count 0.  Actions without a signup whose gap is NULL have lost already.
    With ``signups`` (typed, one row per id) winners also get their signup's countries and score.
    """
    detail = None if signups is None else signups.select(
        F.col("id").alias("broker_id"), F.col("country_residency").alias("broker_country_residency"),
        F.col("ip_country").alias("broker_ip_country"), "important_score")
    ranked = closest_per_group(first, group="broker_id", gap="conversion_seconds", extra=detail)
    matched = F.col("broker_id").isNotNull()
    won = matched & (F.col("conversion_seconds") == F.col("_min_gap"))
    keep = (~matched) | won
    held = SIGNUP_DETAIL if signups is not None else ("broker_id", "broker_timestamp")
    others = [c for c in first.columns if c not in MATCH]
    mapped = F.when(won, F.col("_winners")).otherwise(F.lit(0)).cast("bigint")
    return ranked.select(
        *others, *[F.when(won, F.col(c)).alias(c) for c in held],
        F.when(keep, F.col("conversion_seconds")).alias("conversion_seconds"),
        F.when(won, F.lit(True)).when(~matched & F.col("conversion_seconds").isNotNull(), F.lit(False)).alias("is_converted"),
        mapped.alias("conversion_mapped_count"),
        (mapped > 1).alias("is_several_conversion"))


def attribution_winner(actions: DataFrame, signups: DataFrame, split: int | dict[str, int] = 1) -> DataFrame:
    first = first_match(actions.select("id", "country_name", "created_at"), signups, split, contenders=True).checkpoint()
    w = pick_winners(first)
    return w.select(F.col("id").alias("conversion_id"), "broker_id", "conversion_seconds",
                    "is_converted", "conversion_mapped_count", "is_several_conversion")


def with_session_counters(rows: DataFrame, *, won_id: str = "broker_id",
                          shared: str | None = "conversion_mapped_count",
                          split_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add session_action_counter, last_action_by_session_count,
    is_last_action_by_session and conversions_by_session.

    ``rows`` holds typed actions (``id``, ``session_id``, ``created_at``) and
    the won signup id ``won_id``.  All actions with a NULL session form one
    session.  Sessions are split by hour for the numbering, so a session with
    a large share of all rows is still numbered by many tasks.

    conversions_by_session (distinct won signups) is the number of winning
    rows of the session minus the repeats of one signup inside it.  Repeats
    only occur among tied winners (``shared`` > 1, when that column is given),
    so the correction is computed on that small set and the full table needs
    no distinct aggregation.
    """
    g = [F.col("session_id").isNull().alias("_gnull"),
         F.coalesce(F.col("session_id"), F.lit(0).cast("bigint")).alias("_g")]
    keyed = rows.select("*", *g)
    tied = keyed.where(F.col(won_id).isNotNull())
    if shared is not None:
        tied = tied.where(F.col(shared) > 1)
    repeats = (tied.groupBy("_gnull", "_g", won_id).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("_gnull", "_g").agg(F.sum(F.col("_n") - 1).alias("_repeats")))
    at = TM.epoch_micros(F.col("created_at"))
    split = F.coalesce(TM.floor_div(at, split_micros), F.lit(_LAST).cast("bigint"))
    ranked = number_within_groups(
        keyed, group=["_gnull", "_g"], split=split,
        order=[F.col("created_at").asc_nulls_last(), F.col("id").asc()], extra=repeats,
        sums={"_won": F.col(won_id).isNotNull().cast("bigint")})
    conversions = F.col("_won") - F.coalesce(F.col("_repeats"), F.lit(0))
    return ranked.select(
        *rows.columns,
        F.col("_rank").cast("bigint").alias("session_action_counter"),
        F.col("_size").cast("bigint").alias("last_action_by_session_count"),
        (F.col("_rank") == F.col("_size")).alias("is_last_action_by_session"),
        conversions.cast("bigint").alias("conversions_by_session"))


def session_counters(actions: DataFrame, signups: DataFrame, split: int | dict[str, int] = 1) -> DataFrame:
    first = first_match(actions.select("id", "session_id", "country_name", "created_at"),
                        signups, split, contenders=True).checkpoint()
    w = pick_winners(first).select("id", "session_id", "created_at", "broker_id",
                                   "conversion_mapped_count").checkpoint()
    c = with_session_counters(w)
    return c.select(F.col("id").alias("conversion_id"), "session_id", "session_action_counter",
                    "last_action_by_session_count", "is_last_action_by_session",
                    "conversions_by_session")


def first_matches(actions: DataFrame, signups: DataFrame, split: int | dict[str, int] = 1,
                  contenders: bool = False) -> DataFrame:
    """Each action's first qualifying signup, with just what winner pick and session numbering need."""
    return first_match(actions.select("id", "session_id", "country_name", "created_at"), signups, split, contenders).drop("country_name")


def attributed_rows(winners: DataFrame, actions: DataFrame, pages: DataFrame) -> DataFrame:
    """The wide rows of picked winners, which must hold whole sessions.

    The actions' own columns, long element texts among them, join here for the first time.
    """
    own = actions.select("id", "country_name", "is_mobile", "ui_element", "measurement_category").join(
        page_lookup(pages), "measurement_category", "left")
    return with_session_counters(winners).join(own, "id").select(
        F.col("id").alias("conversion_id"), "session_id", "session_action_counter",
        "last_action_by_session_count", "is_last_action_by_session", "conversions_by_session",
        F.col("country_name").alias("conversion_country"), "is_mobile", "ui_element", "created_at",
        "measurement_category", "page_category", "broker_id", "conversion_mapped_count",
        "is_several_conversion", "broker_timestamp", "broker_country_residency",
        "broker_ip_country", "important_score",
        score_bucket(F.col("important_score")).alias("important_score_bucket"),
        "conversion_seconds", "is_converted",
        F.current_timestamp().alias("batched_at"))


def build_attributed(actions: DataFrame, signups: DataFrame, pages: DataFrame,
                     split: int | dict[str, int] = 1) -> DataFrame:
    """The wide attributed table: one row per typed action.

    ``actions``, ``signups`` and ``pages`` are typed tables (clean_* jobs).
    ``batched_at`` is the time of this build.  The first matches and the
    winner pick are each read by several branches of the next step, so they
    are checkpointed (to the shared checkpoint folder) instead of recomputed.
    """
    first = first_matches(actions, signups, split, contenders=True).checkpoint()
    return attributed_rows(pick_winners(first, signups).checkpoint(), actions, pages)


def shared_signup_actions(attributed: DataFrame) -> DataFrame:
    """Actions tied at the smallest gap to one signup (still sharing it)."""
    return (attributed.where(F.col("conversion_mapped_count") > 1)
            .select("conversion_id", "broker_id", "conversion_seconds", "conversion_mapped_count",
                    "created_at", "session_id"))
