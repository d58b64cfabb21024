"""Layer-writing jobs: staging load, full load, upserts and the daily refresh.

Layers live in a ``Catalog`` (versioned Parquet folders).  Every published
table is written as a new version and read back, which also cuts the lineage
so later steps do not recompute earlier ones; keys are checked unique before a
version is published, and every error stops the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.plans import typed as TY
from trailmark.plans.attribution import build_attributed, dense_countries
from trailmark.schemas import ACTION_FIELDS, PAGE_FIELDS, SIGNUP_FIELDS
from trailmark.sources import feed
from trailmark.sources.catalog import Catalog

STAGED_COLUMNS = {
    "site_actions": (*ACTION_FIELDS, "batched_at"),
    "signups": (*SIGNUP_FIELDS, "batched_at"),
    "page_categories": (*PAGE_FIELDS, "batched_at"),
}


# ---------------------------------------------------------------- staging

def load_staging_layer(lines: DataFrame, catalog: Catalog,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stage the three delivered sources in one load; rows and files per source.

    Staging keeps every delivery: a second run appends the same rows again
    with a later load time.  The report counts this load only: data rows
    staged, and files with at least one line.  Both counts are one-row
    aggregates, joined one row to one row.
    """
    catalog.create_namespaces()
    loaded_at = loaded_at or feed.load_time()
    reports = []
    for source, table in (("actions", "site_actions"), ("signups", "signups"),
                          ("page_categories", "page_categories")):
        staged = catalog.append(feed.parse_lines(lines, source, loaded_at), "staging", table)
        this_load = staged.where(F.col("batched_at") == F.lit(loaded_at).cast("timestamp_ntz"))
        rows = this_load.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows_loaded"))
        files = (lines.where(F.col("file_name").startswith(feed.SOURCES[source][0]))
                 .agg(F.count_distinct("file_name").alias("files_loaded")))
        reports.append(rows.crossJoin(files))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- typed layer

def publish_typed(catalog: Catalog, actions: DataFrame, signups: DataFrame,
                  pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Quarantine, type, check and publish the typed layer from staged rows."""
    catalog.write_version(TY.quarantine_actions(actions), "quarantine", "site_actions")
    catalog.write_version(TY.quarantine_signups(signups), "quarantine", "signups")
    out = []
    for table, df, key in (("actions", TY.clean_actions(actions), "id"),
                           ("signups", TY.clean_signups(signups), "id"),
                           ("page_categories", TY.clean_page_map(pages), "page_category")):
        out.append(catalog.publish(df, "typed", table, key))
    return out[0], out[1], out[2]


def publish_attributed(catalog: Catalog, actions: DataFrame, signups: DataFrame,
                       pages: DataFrame, split: int | dict[str, int] = 1) -> DataFrame:
    return catalog.publish(build_attributed(actions, signups, pages, split), "analytics", "attributed", "conversion_id")


def run_full_load(lines: DataFrame, pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Full run from delivered files: staging -> typed -> attributed, all written.

    Actions and signups come from the delivered CSV lines, the page lookup
    from its staged table.  Rows of one run share one load time.
    """
    catalog.create_namespaces()
    catalog.create_tables()
    loaded_at = feed.load_time()
    acts = catalog.append(feed.ingest_actions_csv(lines, loaded_at), "staging", "site_actions")
    sgns = catalog.append(feed.ingest_signups_csv(lines, loaded_at), "staging", "signups")
    pgs = catalog.append(pages.select(*STAGED_COLUMNS["page_categories"]), "staging", "page_categories")
    this = F.col("batched_at") == F.lit(loaded_at).cast("timestamp_ntz")
    typed = publish_typed(catalog, acts.where(this), sgns.where(this),
                          pgs.where(F.col("batched_at") <= F.lit(loaded_at).cast("timestamp_ntz")))
    return publish_attributed(catalog, *typed, split=dense_countries(typed[0]))


def load_csv_folders(catalog: Catalog, root: str) -> DataFrame:
    """Full run from the delivered CSV files below ``root``; returns an account of every file.

    The files of the three delivery folders, of any size, are staged, typed and attributed, and all layers
    are written.  One row per file: ``file_name, source, rows_staged, rows_rejected, keys, won_keys``.
    ``rows_rejected`` can't be typed (or name no page category); ``keys`` are the distinct keys of the
    others, and ``won_keys`` those that a conversion came of.  A key in several files counts in each; a
    file without data rows counts zero.  Any error stops the run.
    """
    catalog.create_namespaces()
    loaded_at = feed.load_time()
    folders = [prefix for prefix, _, _ in feed.SOURCES.values()]
    lines = feed.numbered_lines(catalog.spark, root, folders)
    staged = {source: catalog.append(feed.parse_lines(lines, source, loaded_at), "staging", table).where(
                  F.col("batched_at") == F.lit(loaded_at).cast("timestamp_ntz"))
              for source, table in zip(feed.SOURCES, STAGED_COLUMNS)}
    typed = publish_typed(catalog, *(staged[source].select(*columns) for source, columns in zip(feed.SOURCES, STAGED_COLUMNS.values())))
    won = publish_attributed(catalog, *typed, split=dense_countries(typed[0])).where("broker_id is not null")
    return _account_of_files(feed.file_names(catalog.spark, root, folders), staged, won)


def _account_of_files(files: DataFrame, staged: dict[str, DataFrame], won: DataFrame) -> DataFrame:
    rules = {"actions": (TY.action_reject_reason, F.col("id").try_cast("bigint").cast("string"), "conversion_id"),
             "signups": (TY.signup_reject_reason, TY.signup_key(F.col("timestamp"), F.col("ip_country")), "broker_id"),
             "page_categories": (lambda _: F.when(F.col("page_category").isNull(), "page_category"), F.col("page_category"), "page_category")}
    accounts = None
    for source, (reason, key, won_as) in rules.items():
        rejected = reason(staged[source]).isNotNull()
        rows = (staged[source].select("file_name", rejected.alias("_rejected"), F.when(~rejected, key).alias("_key"))
                .groupBy("file_name", "_rejected", "_key").agg(F.count(F.lit(1)).alias("_rows")))
        winners = won.select(F.col(won_as).cast("string").alias("_key"), F.lit(True).alias("_won")).where("_key is not null").distinct()
        counted = rows.join(winners, "_key", "left").groupBy("file_name").agg(
            F.sum("_rows").alias("rows_staged"), F.sum(F.when(F.col("_rejected"), F.col("_rows"))).alias("rows_rejected"),
            F.count("_key").alias("keys"), F.count("_won").alias("won_keys"))
        own = files.where(F.col("file_name").startswith(feed.SOURCES[source][0])).join(counted, "file_name", "left").select(
            "file_name", F.lit(source).alias("source"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_staged", "rows_rejected", "keys", "won_keys")])
        accounts = own if accounts is None else accounts.unionByName(own)
    return accounts


# ---------------------------------------------------------------- upserts

_MERGE = {"actions": (TY.typed_action_rows, TY.latest_actions, "id", "created_at", TY.TYPED_ACTION_COLUMNS, TY.from_staged_texts),
          "signups": (TY.typed_signup_rows, TY.dedup_signups, "id", "timestamp", TY.TYPED_SIGNUP_COLUMNS, dict),
          "page_categories": (TY.typed_page_rows, TY.dedup_pages, "page_category", None, (*PAGE_FIELDS, "batched_at"), dict)}


def upsert(catalog: Catalog, table: str, staged: DataFrame) -> DataFrame:
    """Merge staged rows into the typed table and publish the result as its new version.

    Every given row takes part, under the same order that picks a row per key in
    a rebuild.  So a load may arrive in parts and in any order, and rows given
    twice change nothing.  Actions and signups are stored by event day: days that
    hold none of the given keys keep their files.  Columns that follow from staged texts
    are derived where rows are written.
    """
    typed_rows, latest, key, time_column, columns, derive = _MERGE[table]
    derived = derive()
    rows, existing = typed_rows(staged).drop(*derived), catalog.read("typed", table)
    if existing is not None:
        held = existing if time_column is None else existing.join(rows.select(key).distinct(), key, "left_semi")
        rows = rows.unionByName(held.drop(*derived), allowMissingColumns=True)
    if time_column is None:
        return catalog.publish(latest(rows), "typed", table, key).select(*columns)
    return catalog.replace_rows(latest(rows), "typed", table, key, time_column, derived=derived).select(*columns)


def upsert_at_cutoff(catalog: Catalog, table: str, staged: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Typed table built from loads up to ``cutoff``, then the later loads merged in."""
    before = staged.where(F.col("batched_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    upsert(catalog, table, before)
    return upsert(catalog, table, TY.rows_since_last_load(staged, cutoff))


def midpoint_load(staged: DataFrame) -> dt.datetime:
    """The load time halfway between a table's first and last load (one scalar)."""
    lo, hi = staged.agg(F.min("batched_at"), F.max("batched_at")).first()
    if lo is None:
        return TY.EPOCH_START
    return lo + (hi - lo) / 2
