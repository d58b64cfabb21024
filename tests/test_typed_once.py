"""Jobs that read the actions several times type them once (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from trailmark import jobs
from trailmark.schemas import STAGED_ACTIONS, STAGED_PAGES, STAGED_SIGNUPS

LOAD = dt.datetime(2026, 1, 2)


def test_attributed_table_reads_stored_actions(spark, tmp_path):
    first = {"id": "1", "session_id": " 7", "country_name": " de ", "is_mobile": "T", "created_at": "2026-01-01 12:00:00", "batched_at": LOAD}
    later = first | {"session_id": "8", "country_name": "fr", "is_mobile": None, "created_at": "2026-01-01 12:00:01"}
    for name, schema, rows in (("site_actions", STAGED_ACTIONS, [first, later, first | {"id": "2"}]),
                               ("signups", STAGED_SIGNUPS, []), ("page_categories", STAGED_PAGES, [])):
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table = jobs.attributed_table(spark, str(tmp_path))
    got = sorted((r.conversion_id, r.session_id, r.conversion_country, r.is_mobile) for r in table.collect())
    assert got == [(1, 8, "FR", None), (2, 7, "DE", True)]
    assert not [f for f in table.inputFiles() if "site_actions" in f]
