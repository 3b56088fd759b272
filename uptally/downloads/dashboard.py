"""Reports for the download dashboard."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from uptally.functions.calendar import (
    Moment,
    instant_or_now,
    monday_on_or_before,
    month_start,
)
from uptally.operators.joins import null_safe_join
from uptally.operators.ranking import top_values

RECENT_WEEKS = 4


def refresh_date(daily: DataFrame) -> DataFrame:
    """Return one row with the latest download date, which is null if there is none."""
    return daily.agg(F.max("download_date").alias("max_date"))


def project_years(weekly: DataFrame) -> DataFrame:
    """Return the distinct project and year pairs for the dashboard selectors."""
    return weekly.select("project", "year").distinct()


def monthly_downloads(
    weekly: DataFrame, project: str = "%", year: str = "%"
) -> DataFrame:
    """Downloads per project and month, largest first, for ``LIKE`` patterns on project and year.

    A whole week counts under the month and the year of its Monday.
    """
    return _aggregate_monthly(weekly, [(project, year)]).orderBy(desc("downloads"))


def monthly_selections(
    weekly: DataFrame, selections: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute :func:`monthly_downloads` for several ``(project, year)`` patterns in one aggregation."""
    matches = [
        when(
            _matches_selection(project, year),
            struct(
                lit(project).alias("project_pattern"), lit(year).alias("year_pattern")
            ),
        )
        for project, year in selections
    ]
    return _aggregate_monthly(weekly, selections).select(
        inline(array_compact(array(*matches))), "*"
    )


def first_recent_week(as_of: Moment | None = None) -> date:
    """Return the Monday four weeks before the week of ``as_of`` (default today). All weeks from then on are recent."""
    return monday_on_or_before(instant_or_now(as_of)) - timedelta(weeks=RECENT_WEEKS)


def recent_weeks(weekly: DataFrame, as_of: Moment | None = None) -> DataFrame:
    """Return the recent weeks that have downloads, newest first."""
    weeks_df = _filter_recent_weeks(weekly, as_of).select("week_start_date").distinct()
    return weeks_df.orderBy(desc("week_start_date"))


def top_python_versions(
    weekly: DataFrame, as_of: Moment | None = None, k: int = 6, min_total: int = 0
) -> DataFrame:
    """Return recent downloads per project for the top ``k`` Python versions, keeping totals above ``min_total``."""
    totals_df = _top_by_project(weekly, "python_version", as_of, k)
    report_df = totals_df.select("project", "python_version", "total_downloads")
    return report_df.filter(col("total_downloads") > min_total)


def top_countries(
    weekly: DataFrame, as_of: Moment | None = None, k: int = 5
) -> DataFrame:
    """Return recent downloads per project for the top ``k`` countries by downloads."""
    return _top_by_project(weekly, "country_code", as_of, k)


def all_reports(
    daily: DataFrame, weekly: DataFrame, as_of: Moment | None
) -> dict[str, DataFrame]:
    """Return the reports for the dashboard's initial view, keyed by table name."""
    return {
        "refresh_date": refresh_date(daily),
        "project_years": project_years(weekly),
        "monthly_downloads": monthly_downloads(weekly),
        "recent_weeks": recent_weeks(weekly, as_of),
        "top_python_versions": top_python_versions(weekly, as_of),
        "top_countries": top_countries(weekly, as_of),
    }


def _aggregate_monthly(
    weekly: DataFrame, selections: Sequence[tuple[str, str]]
) -> DataFrame:
    return (
        weekly.withColumn("month", month_start("week_start_date"))
        .filter(
            reduce(or_, (_matches_selection(*selection) for selection in selections))
        )
        .groupBy("month", "project")
        .agg(F.sum("weekly_download_sum").alias("downloads"))
    )


def _matches_selection(project: str, year: str) -> Column:
    # Only % and _ are special in a pattern, so Spark's escape character is itself escaped.
    project, year = (pattern.replace("\\", "\\\\") for pattern in (project, str(year)))
    return col("project").like(project) & F.year("month").cast("string").like(year)


def _filter_recent_weeks(weekly: DataFrame, as_of: Moment | None) -> DataFrame:
    return weekly.filter(col("week_start_date") >= first_recent_week(as_of))


def _top_by_project(
    weekly: DataFrame, dimension: str, as_of: Moment | None, k: int
) -> DataFrame:
    """Return recent downloads per project for a dimension's top ``k`` values. Nulls are ranked, then dropped."""
    total = F.sum("weekly_download_sum").alias("total_downloads")
    totals_df = (
        _filter_recent_weeks(weekly, as_of).groupBy(dimension, "project").agg(total)
    )
    top_values_df = (
        top_values(totals_df, dimension, "total_downloads", k)
        .select(dimension)
        .dropna()
    )
    # A semi join would be pushed below the aggregation, and the input would be scanned twice.
    return null_safe_join(totals_df, top_values_df, [dimension]).orderBy(
        desc("total_downloads")
    )
