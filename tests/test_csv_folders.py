"""Loads from CSV files on disk: line numbers of files read in parts, and the account of each file.  All files are made up."""

from __future__ import annotations

from trailmark import jobs

ACTIONS = "id;session_id;country_name;is_mobile;ui_element;created_at;measurement_category"


def write(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_account_of_each_file(spark, tmp_path):
    def action(i, minute, country="AA"):
        return f"{i};{i};{country};true;button;2026-03-01 11:{minute};01"

    write(tmp_path, "drop/actions/w1/a.csv", "\n".join([ACTIONS, action(1, "10:00"), action(2, "20:00"), action("x", "30:00"), ""]))
    write(tmp_path, "drop/actions/w2/b.csv", "\r\n".join([ACTIONS, action(2, "20:00"), action("02", "20:00"), action(3, "30:00", "BB"), "", ""]))
    write(tmp_path, "drop/actions/w2/none.csv", ACTIONS + "\n")
    write(tmp_path, "drop/signups/w1/s.csv", "timestamp,country_residency,ip_country,important_score\n"
          "1772366400,AA,ZZ,70\n1772366400,AA,ZZ,70\n1772366401,CC,CC,70\nsoon,AA,AA,1\n")
    write(tmp_path, "drop/page_categories/map.csv", "page_category;measurement_category\nhome;01\nother;02\nNA;03\n")
    got = {r.file_name: tuple(r)[1:] for r in jobs.load_csv_folders(spark, str(tmp_path)).collect()}
    assert got == {
        "drop/actions/w1/a.csv": ("actions", 3, 1, 2, 1), "drop/actions/w2/b.csv": ("actions", 3, 0, 2, 1),
        "drop/actions/w2/none.csv": ("actions", 0, 0, 0, 0), "drop/signups/w1/s.csv": ("signups", 4, 1, 2, 1),
        "drop/page_categories/map.csv": ("page_categories", 3, 1, 2, 1)}
