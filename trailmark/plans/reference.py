"""Plain SQL statements of what the jobs compute, for cross-checking with DuckDB.

Each ``<job>.sql`` beside this module finishes the WITH list of
``typed_layer.sql`` (the typed tables and the attributed table written as a
naive theta join; for the nearest flavour also ``nearest_layer.sql``) with its
own SELECT.  The statements run over views named
like the staged tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Jobs whose statement also needs the nearest-flavour definitions.
_NEAREST = ("asof_nearest", "build_attributed_nearest", "nearest_winner_cleanup",
            "slowest_conversions_top100")
# Jobs over the delivered CSV lines instead of the staged tables.
_FEED = ("ingest_actions_csv", "ingest_signups_csv", "ingest_page_map_csv", "load_staging_layer")
_SHARED = ("typed_layer", "nearest_layer", "feed_layer")


def reference_sql(name: str) -> str:
    """Complete SQL text for job ``name``."""
    if name in _FEED:
        return (_HERE / "feed_layer.sql").read_text() + "\n" + (_HERE / f"{name}.sql").read_text()
    if name == "run_full_load":
        return _from_feed((_HERE / f"{name}.sql").read_text())
    parts = [(_HERE / "typed_layer.sql").read_text()]
    if name in _NEAREST:
        parts.append((_HERE / "nearest_layer.sql").read_text())
    parts.append((_HERE / f"{name}.sql").read_text())
    return "\n".join(parts)


def _from_feed(select: str) -> str:
    """The typed-layer statement over actions and signups parsed from the feed.

    All rows of one full load share one load time, so a constant stands in.
    """
    typed = (_HERE / "typed_layer.sql").read_text().split("\nWITH\n", 1)[1]
    staged = (
        ",\nsite_actions AS (\n  SELECT id, session_id, country_name, is_mobile, ui_element, created_at,\n"
        "         measurement_category, TIMESTAMP '2000-01-01 00:00:00' AS batched_at FROM ingested_actions\n),\n"
        "signups AS (\n  SELECT \"timestamp\", country_residency, ip_country, important_score,\n"
        "         TIMESTAMP '2000-01-01 00:00:00' AS batched_at FROM ingested_signups\n),\n")
    return (_HERE / "feed_layer.sql").read_text() + staged + typed + "\n" + select


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)
