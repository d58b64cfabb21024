"""Runnable jobs: each takes a SparkSession and the folder of staged tables.

A job reads ``site_actions``, ``signups``, ``page_categories`` and
``feed_lines`` (Parquet) from the folder, derives everything else with Spark
and returns a lazy DataFrame.  Jobs that publish layers write them below the
shared folder of ``spark.checkpoint.dir``.  Metric, forecast and chi-square jobs
also take the root of a stored catalog and then read its attributed table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.plans import attribution as A
from trailmark.plans import backtest as BT
from trailmark.plans import metrics as M
from trailmark.plans import dashboard as DB
from trailmark.plans import drivers as DR
from trailmark.plans import incremental as INC
from trailmark.plans import journeys as J
from trailmark.plans import metric_sums as MS
from trailmark.plans import nearest as N
from trailmark.plans import paths as PA
from trailmark.plans import pipeline as P
from trailmark.plans import reattribution as RE
from trailmark.plans import reports as RP
from trailmark.plans import statistics as ST
from trailmark.sources.catalog import Catalog
from trailmark.plans import typed as TY
from trailmark.session import tune_for_deep_plans
from trailmark.sources import feed
from trailmark.sources.tables import Staged, read_table


def _staged(spark: SparkSession, folder: str) -> Staged:
    tune_for_deep_plans(spark)
    return Staged.from_folder(spark, folder)


def _typed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    st = _staged(spark, folder)
    return TY.clean_actions(st.actions), TY.clean_signups(st.signups), TY.clean_page_map(st.pages)


def _stored_typed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The typed tables for jobs that read the actions several times: typed once, written and read back."""
    actions, signups, pages = _typed(spark, folder)
    return Catalog.for_run(spark, "typed").write_version(actions, "typed", "actions"), signups, pages


def attributed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The attributed table of ``folder``.

    If the folder is the root of a catalog that a load or refresh has written, this is the newest stored
    version, so metrics cost one scan of the columns they need.  Otherwise the table is built from the
    folder's staged tables.
    """
    stored = Catalog(spark, folder).read("analytics", "attributed")
    if stored is not None:
        return stored
    actions, signups, pages = _stored_typed(spark, folder)
    return A.build_attributed(actions, signups, pages)


# ---------------------------------------------------------------- typed layer

def quarantine_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Untypeable staged actions, written to the quarantine layer."""
    catalog = Catalog.for_run(spark, "quarantine-actions")
    return catalog.write_version(TY.quarantine_actions(_staged(spark, folder).actions),
                                 "quarantine", "site_actions")


def quarantine_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Untypeable staged signups, written to the quarantine layer."""
    catalog = Catalog.for_run(spark, "quarantine-signups")
    return catalog.write_version(TY.quarantine_signups(_staged(spark, folder).signups),
                                 "quarantine", "signups")


def _publish_typed(spark: SparkSession, name: str, staged: DataFrame, quarantine, clean, key: str,
                   quarantine_table: str | None) -> DataFrame:
    catalog = Catalog.for_run(spark, f"typed-{name}")
    if quarantine is not None:
        catalog.write_version(quarantine(staged), "quarantine", quarantine_table)
    return catalog.publish(clean(staged), "typed", name, key)


def clean_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed actions: quarantine written, typed table written and its id checked unique."""
    return _publish_typed(spark, "actions", _staged(spark, folder).actions, TY.quarantine_actions,
                          TY.clean_actions, "id", "site_actions")


def clean_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Typed signups: quarantine written, typed table written and its id checked unique."""
    return _publish_typed(spark, "signups", _staged(spark, folder).signups, TY.quarantine_signups,
                          TY.clean_signups, "id", "signups")


def clean_page_map(spark: SparkSession, folder: str) -> DataFrame:
    """Typed page lookup, written."""
    return _publish_typed(spark, "page_categories", _staged(spark, folder).pages, None,
                          TY.clean_page_map, "page_category", None)


# ---------------------------------------------------------------- attribution

def attribution_candidates(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, _ = _typed(spark, folder)
    return A.attribution_candidates(actions, signups)


def attribution_first_match(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, _ = _typed(spark, folder)
    return A.attribution_first_match(actions, signups)


def attribution_winner(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, _ = _typed(spark, folder)
    return A.attribution_winner(actions, signups)


def session_counters(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, _ = _typed(spark, folder)
    return A.session_counters(actions, signups)


def build_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """The attributed table, written as a new version after its key is checked unique."""
    actions, signups, pages = _stored_typed(spark, folder)
    return P.publish_attributed(Catalog.for_run(spark, "attributed"), actions, signups, pages)


def shared_signup_actions(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_signup_actions(attributed_table(spark, folder))


def late_signup_reattribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day, the loaded actions whose attribution the day's signups changed."""
    st = _staged(spark, folder)
    return RE.late_signup_reattribution(st.actions, st.signups)


# ---------------------------------------------------------------- metrics

def _mart(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(attributed_table(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


conversion_count_by_country = _mart(M.conversion_count_by_country)
daily_rate_by_page_category = _mart(M.daily_rate_by_page_category)
rate_by_selected_page_categories = _mart(M.rate_by_selected_page_categories)
daily_rate_by_ui_element = _mart(M.daily_rate_by_ui_element)
daily_overall_rate = _mart(M.daily_overall_rate)
rate_by_country = _mart(M.rate_by_country)
conversions_by_page_category = _mart(M.conversions_by_page_category)
conversions_by_ui_element = _mart(M.conversions_by_ui_element)
weekly_rate_by_country = _mart(M.weekly_rate_by_country)
daily_rate_by_device = _mart(M.daily_rate_by_device)
weekly_conversions = _mart(M.weekly_conversions)
weekly_conversions_by_ui_element = _mart(M.weekly_conversions_by_ui_element)
weekly_conversions_by_measurement_category = _mart(M.weekly_conversions_by_measurement_category)
high_value_by_country_bucket = _mart(M.high_value_by_country_bucket)
high_value_by_country = _mart(M.high_value_by_country)
max_conversion_delay = _mart(M.max_conversion_delay)
score_bucket_counts = _mart(M.score_bucket_counts)
match_basis_share = _mart(M.match_basis_share)
conversion_delay_histogram = _mart(M.conversion_delay_histogram)
session_summary = _mart(M.session_summary)
conversion_delay_quantiles_approx = _mart(M.conversion_delay_quantiles_approx)


def signup_attribution_daily(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, pages = _stored_typed(spark, folder)
    return M.signup_attribution_daily(signups, A.build_attributed(actions, signups, pages))


conversion_path_length = _mart(PA.conversion_path_length)


def touchpoint_credit(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, pages = _stored_typed(spark, folder)
    return PA.touchpoint_credit(actions, signups, A.build_attributed(actions, signups, pages))


def chance_match_baseline(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, _ = _typed(spark, folder)
    return PA.chance_match_baseline(actions, signups)


def distinct_sessions_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.distinct_sessions_daily_approx(TY.clean_actions(_staged(spark, folder).actions))


# ---------------------------------------------------------------- statistics

def forecast_overall_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ST.forecast_overall_rate(M.daily_overall_rate(attributed_table(spark, folder)), 60)


def forecast_rate_by_page_category(spark: SparkSession, folder: str) -> DataFrame:
    daily = M.daily_rate_by_page_category(attributed_table(spark, folder))
    return ST.forecast_by_group(daily, "page_category", 21)


def forecast_rate_by_ui_element(spark: SparkSession, folder: str) -> DataFrame:
    daily = M.daily_rate_by_ui_element(attributed_table(spark, folder))
    return ST.forecast_by_group(daily, "ui_element", 21)


def chi_square_page_category(spark: SparkSession, folder: str) -> DataFrame:
    return ST.chi_square_by(M.conversions_by_page_category(attributed_table(spark, folder)),
                            "page_category")


def chi_square_ui_element(spark: SparkSession, folder: str) -> DataFrame:
    counts = M.conversions_by_ui_element(attributed_table(spark, folder)).drop("conversion_rate")
    return ST.chi_square_by(counts, "ui_element")


def chi_square_country(spark: SparkSession, folder: str) -> DataFrame:
    counts = M.rate_by_country(attributed_table(spark, folder)).drop("conversion_rate")
    return ST.chi_square_by(counts, "conversion_country")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far the trend forecasts of past Mondays would have missed the actual rates."""
    return BT.forecast_backtest(MS.metric_sums(attributed_table(spark, folder)).checkpoint())


conversion_drivers = _mart(DR.conversion_drivers)


def page_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Share of converting sessions that would be lost without each page category."""
    return J.page_removal_effect(Catalog.for_run(spark, "journeys"), attributed_table(spark, folder))


# ---------------------------------------------------------------- nearest flavour

def asof_nearest(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, _ = _typed(spark, folder)
    return N.asof_nearest(actions, signups)


def _nearest_table(spark: SparkSession, folder: str) -> DataFrame:
    actions, signups, pages = _stored_typed(spark, folder)
    return N.build_attributed_nearest(actions, signups, pages)


def build_attributed_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-flavour table, appended to the analytics layer's Parquet dataset."""
    catalog = Catalog.for_run(spark, "nearest")
    return catalog.append(_nearest_table(spark, folder), "analytics", "attributed_nearest")


def nearest_winner_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table clean-up of the nearest flavour, written as the cleaned dataset."""
    catalog = Catalog.for_run(spark, "nearest-cleanup")
    table = catalog.append(_nearest_table(spark, folder), "analytics", "attributed_nearest")
    return catalog.write_version(N.nearest_winner_cleanup(table), "analytics", "attributed_nearest_cleaned")


def slowest_conversions_top100(spark: SparkSession, folder: str) -> DataFrame:
    return N.slowest_conversions_top100(N.nearest_winner_cleanup(_nearest_table(spark, folder)))


# ---------------------------------------------------------------- staging and loads

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    tune_for_deep_plans(spark)
    return read_table(spark, folder, "feed_lines")


def ingest_actions_csv(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog.for_run(spark, "ingest-actions")
    return catalog.append(feed.ingest_actions_csv(_lines(spark, folder), feed.load_time()),
                          "staging", "site_actions")


def ingest_signups_csv(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog.for_run(spark, "ingest-signups")
    return catalog.append(feed.ingest_signups_csv(_lines(spark, folder), feed.load_time()),
                          "staging", "signups")


def ingest_page_map_csv(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog.for_run(spark, "ingest-pages")
    return catalog.append(feed.ingest_page_map_csv(_lines(spark, folder), feed.load_time()),
                          "staging", "page_categories")


def load_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    return P.load_staging_layer(_lines(spark, folder), Catalog.for_run(spark, "staging"))


def run_full_load(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return P.run_full_load(_lines(spark, folder), st.pages, Catalog.for_run(spark, "full-load"))


def load_csv_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Full run from the CSV files below ``folder`` (drop/actions, drop/signups, drop/page_categories); counts per file."""
    tune_for_deep_plans(spark)
    return P.load_csv_folders(Catalog.for_run(spark, "csv-load"), folder)


def _upsert_job(table: str, source: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        staged = read_table(spark, folder, source)
        tune_for_deep_plans(spark)
        catalog = Catalog.for_run(spark, f"upsert-{table}")
        return P.upsert_at_cutoff(catalog, table, staged, P.midpoint_load(staged))
    job.__name__ = f"upsert_{table}"
    job.__doc__ = (f"Typed {table} built from the loads up to the middle load time, then "
                   "the later loads merged in as a new version.")
    return job


upsert_actions = _upsert_job("actions", "site_actions")
upsert_signups = _upsert_job("signups", "signups")
upsert_page_map = _upsert_job("page_categories", "page_categories")


def rows_since_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staged actions a typed table built from the earlier half of the loads has not taken in."""
    staged = _staged(spark, folder).actions
    target = TY.clean_actions(staged.where(F.col("batched_at") <= F.lit(P.midpoint_load(staged))
                                           .cast("timestamp_ntz")))
    return TY.rows_since_last_load(staged, TY.latest_load(target))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return TY.duplicate_key_report(st.actions, st.signups, st.pages)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return TY.late_arrival_report(st.actions, st.signups)


def page_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    actions, _, pages = _typed(spark, folder)
    return TY.page_category_coverage(actions, pages)


# ---------------------------------------------------------------- incremental

def incremental_recompute_affected(spark: SparkSession, folder: str,
                                   cutoff: dt.datetime = dt.datetime(2026, 5, 31)) -> DataFrame:
    """Actions whose attributed row may change through the loads after ``cutoff``."""
    st = _staged(spark, folder)
    return INC.recompute_affected(st.actions, st.signups, cutoff)


def _cutoffs(st: Staged, runs: int) -> list[dt.datetime | None]:
    """Evenly spaced load times up to which each run takes the loads; the last run takes everything."""
    lo, hi = st.actions.agg(F.min("batched_at"), F.max("batched_at")).first()
    return [None if i == runs or lo is None else lo + (hi - lo) * i / runs for i in range(1, runs + 1)]


def incremental_refresh(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Daily refresh replayed in ``runs`` runs over the staged loads; the last run's table.

    Each run takes the loads up to its cutoff (evenly spaced load times, the
    last run taking everything), so the result equals a full rebuild.
    """
    st = _staged(spark, folder)
    catalog = Catalog.for_run(spark, "refresh")
    table = None
    for upto in _cutoffs(st, runs):
        table = INC.refresh(catalog, st.actions, st.signups, st.pages, upto)
    return table


def daily_metric_sums(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Stored sums per day behind the metrics, corrected after each of ``runs`` daily refreshes."""
    st = _staged(spark, folder)
    catalog = Catalog.for_run(spark, "metric-sums")
    sums = None
    for upto in _cutoffs(st, runs):
        INC.refresh(catalog, st.actions, st.signups, st.pages, upto)
        sums = MS.update_sums(catalog)
    return sums


def weekly_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly conversions as reported at the end of each week with loads, from the table stored then."""
    st = _staged(spark, folder)
    return RP.report_each_week(Catalog.for_run(spark, "weekly-reports"), st.actions, st.signups, st.pages, whole=True)


# ---------------------------------------------------------------- dashboard

def refresh_dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """Build the attributed table once, then write the eleven chart datasets from it."""
    actions, signups, pages = _stored_typed(spark, folder)
    catalog = Catalog.for_run(spark, "dashboard")
    return DB.refresh_dashboard(catalog, P.publish_attributed(catalog, actions, signups, pages))
