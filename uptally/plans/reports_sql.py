"""SQL statements for the rollup and dashboard queries."""

from uptally.plans.common_sql import DOWNLOADS_CTE, TRACKED_PACKAGES_SUBQUERY

_DIMENSIONS = """
download_date, system_name, system_release, version, project, country_code, cpu, python_version"""
_DAILY_STATS_COLUMNS = f"md5(concat_ws('|', {_DIMENSIONS})) AS id, {_DIMENSIONS}, count(*) AS daily_download_sum"

DAILY_STATS = (
    f"WITH {DOWNLOADS_CTE} SELECT {_DAILY_STATS_COLUMNS} FROM log GROUP BY ALL"
)

DAILY_STATS_INCREMENTAL = f"""
WITH {DOWNLOADS_CTE}
SELECT {_DAILY_STATS_COLUMNS},
       max(CASE WHEN arrived_at <= '2024-10-01' THEN 1
                WHEN arrived_at <= '2024-12-01' THEN 2 ELSE 3 END) AS last_run
FROM log WHERE arrived_at <= '2025-02-14' GROUP BY ALL"""

PUBLISH_DAILY_STATS = f"WITH {DOWNLOADS_CTE} SELECT {_DAILY_STATS_COLUMNS} FROM log WHERE project IN {TRACKED_PACKAGES_SUBQUERY} GROUP BY ALL"

WEEKLY_DOWNLOADS = f"""
WITH {DOWNLOADS_CTE}
SELECT project, week_start_date, year, version, country_code, python_version,
       count(*) AS weekly_download_sum
FROM log GROUP BY ALL"""

REFRESH_DATE = f"WITH {DOWNLOADS_CTE} SELECT max(download_date) AS max_date FROM log"

PROJECT_YEARS = f"WITH {DOWNLOADS_CTE} SELECT DISTINCT project, year FROM log"

MONTHLY_DOWNLOADS = f"""
WITH {DOWNLOADS_CTE}
SELECT date_trunc('month', week_start_date)::DATE AS month, project, count(*) AS downloads
FROM dated GROUP BY ALL"""

MONTHLY_DOWNLOADS_FILTERED = f"""
WITH {DOWNLOADS_CTE}, selections(project_pattern, year_pattern) AS (
    VALUES ('quorlframe', '%'), ('ozmira_sql', '2024'), ('%', '2025')
)
SELECT project_pattern, year_pattern, date_trunc('month', week_start_date)::DATE AS month, project,
       count(*) AS downloads
FROM log JOIN selections
  ON project LIKE project_pattern AND year(week_start_date)::VARCHAR LIKE year_pattern
GROUP BY ALL"""

_RECENT_DOWNLOADS_CTE = (
    f"{DOWNLOADS_CTE}, recent AS (FROM log WHERE download_date >= '2025-01-13')"
)

RECENT_WEEKS = (
    f"WITH {_RECENT_DOWNLOADS_CTE} SELECT DISTINCT week_start_date FROM recent"
)

TOP_PYTHON_VERSIONS = f"""
WITH {_RECENT_DOWNLOADS_CTE}
SELECT project, python_version, count(*) AS total_downloads
FROM recent
WHERE python_version IN (
    SELECT python_version FROM recent GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 6)
GROUP BY ALL"""

TOP_COUNTRIES = f"""
WITH {_RECENT_DOWNLOADS_CTE}
SELECT country_code, project, count(*) AS total_downloads
FROM recent
WHERE country_code IN (
    SELECT country_code FROM recent GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 5)
GROUP BY ALL"""
