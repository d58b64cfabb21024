"""Chart datasets of the dashboard, all from one snapshot of the attributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.plans import metrics as M
from trailmark.plans import statistics as ST
from trailmark.sources.catalog import Catalog


def datasets(attributed: DataFrame) -> dict[str, DataFrame]:
    """The eleven chart inputs, each a lazy DataFrame over ``attributed``."""
    return {
        "conversion_count_by_country": M.conversion_count_by_country(attributed),
        "rate_by_selected_page_categories": M.rate_by_selected_page_categories(attributed),
        "rate_by_country": M.rate_by_country(attributed),
        "forecast_rate_by_page_category":
            ST.forecast_by_group(M.daily_rate_by_page_category(attributed), "page_category", 21),
        "forecast_rate_by_ui_element":
            ST.forecast_by_group(M.daily_rate_by_ui_element(attributed), "ui_element", 21),
        "forecast_overall_rate": ST.forecast_overall_rate(M.daily_overall_rate(attributed), 60),
        "chi_square_page_category":
            ST.chi_square_by(M.conversions_by_page_category(attributed), "page_category"),
        "weekly_conversions": M.weekly_conversions(attributed),
        "weekly_conversions_by_ui_element": M.weekly_conversions_by_ui_element(attributed),
        "weekly_conversions_by_measurement_category":
            M.weekly_conversions_by_measurement_category(attributed),
        "high_value_by_country_bucket": M.high_value_by_country_bucket(attributed),
    }


def refresh_dashboard(catalog: Catalog, snapshot: DataFrame) -> DataFrame:
    """Write every dataset as its own table; one row per dataset with its row count.

    ``snapshot`` must be a stored version of the attributed table, so that all
    datasets are computed from the same rows.
    """
    counts = []
    for name, df in datasets(snapshot).items():
        written = catalog.write_version(df, "analytics", f"dashboard_{name}")
        counts.append(written.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
