"""Reference SQL for the download analyses that produce exact results."""

from uptally.plans.common_sql import DOWNLOADS_CTE, TRACKED_PACKAGES_SUBQUERY

WEEKLY_GROWTH = f"""
WITH {DOWNLOADS_CTE}, counts AS (
    SELECT project, week_start_date, count(*) AS n FROM dated GROUP BY ALL
), grid AS (
    SELECT project, unnest(generate_series(
        min(week_start_date), (SELECT max(week_start_date) FROM counts), INTERVAL 7 DAY
    ))::DATE AS week_start_date
    FROM counts GROUP BY project
)
SELECT project, week_start_date, coalesce(n, 0) AS downloads,
       lag(downloads) OVER (PARTITION BY project ORDER BY week_start_date) AS previous_downloads,
       (downloads - previous_downloads) / nullif(previous_downloads, 0) AS growth
FROM grid LEFT JOIN counts USING (project, week_start_date)"""

ROLLING_DOWNLOADS = f"""
WITH {DOWNLOADS_CTE}
SELECT today.*,
       (sum(past.downloads) FILTER (today.download_date - past.download_date < 7))::BIGINT
           AS last_7_days,
       sum(past.downloads)::BIGINT AS last_30_days
FROM days today JOIN days past
  ON past.project = today.project AND today.download_date - past.download_date BETWEEN 0 AND 29
GROUP BY ALL"""

DOWNLOAD_SPIKES = f"""
WITH {DOWNLOADS_CTE}
SELECT today.*, median(coalesce(past.downloads, 0))::DOUBLE AS baseline
FROM days today CROSS JOIN (VALUES (7), (14), (21), (28)) lags(back)
LEFT JOIN days past
  ON past.project = today.project AND past.download_date = today.download_date - back
WHERE today.download_date >= (SELECT min(download_date) + 28 FROM days WHERE project = today.project)
GROUP BY 1, 2, 3 HAVING today.downloads >= 10 AND today.downloads >= 3 * baseline"""

TRACKED_MARKET_SHARE = f"""
WITH {DOWNLOADS_CTE}, counts AS (
    SELECT date_trunc('month', download_date)::DATE AS month, project AS package, count(*) AS n
    FROM dated WHERE project IN {TRACKED_PACKAGES_SUBQUERY} GROUP BY ALL
)
SELECT month, package, coalesce(n, 0) AS downloads,
       downloads / sum(n) OVER (PARTITION BY month) AS share,
       (rank() OVER (PARTITION BY month ORDER BY downloads DESC))::INT AS month_rank
FROM (SELECT DISTINCT month FROM counts) CROSS JOIN {TRACKED_PACKAGES_SUBQUERY} LEFT JOIN counts USING (month, package)"""

RELEASE_ADOPTION = f"""
WITH {DOWNLOADS_CTE}, daily AS (
    SELECT project, version, download_date, count(*) AS n,
           sum(n) OVER (PARTITION BY project, download_date) AS that_day,
           min(download_date) OVER (PARTITION BY project, version) AS first_date
    FROM dated WHERE version IS NOT NULL GROUP BY 1, 2, 3
)
SELECT project, version, first_date, sum(n)::BIGINT AS downloads,
       sum(n) FILTER (download_date <= first_date + 13) / (
           SELECT sum(other.n) FROM daily other WHERE other.project = daily.project
           AND other.download_date BETWEEN daily.first_date AND daily.first_date + 13
       ) AS early_share,
       (min(download_date - first_date) FILTER (2 * n > that_day))::INT AS days_to_majority
FROM daily GROUP BY 1, 2, 3"""

TOP_DIMENSION_VALUES = f"""
WITH {DOWNLOADS_CTE}, long AS (
    SELECT dimension, value FROM log UNPIVOT INCLUDE NULLS (value FOR dimension IN (
        project, country_code, version, system_name, system_release, cpu, python_version))
)
SELECT dimension,
       (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value NULLS LAST))::INT
           AS position,
       value, count(*) AS downloads
FROM long GROUP BY dimension, value QUALIFY position <= 10"""

PYTHON_SUPPORT_FLOOR = rf"""
WITH {DOWNLOADS_CTE}, counts AS (
    SELECT project, date_trunc('month', download_date)::DATE AS month,
           regexp_extract(details.python, '^(\d+)', 1)::INT AS major,
           regexp_extract(details.python, '\.(\d+)', 1)::INT AS minor, count(*) AS n
    FROM dated WHERE regexp_matches(details.python, '^\d{{1,4}}\.\d{{1,4}}(\D|$)') GROUP BY ALL
), coverage AS (
    SELECT *, sum(n) OVER (PARTITION BY project, month) AS total,
           sum(n) OVER (PARTITION BY project, month ORDER BY major DESC, minor DESC) AS served
    FROM counts
)
SELECT project, month, total::BIGINT AS downloads, major || '.' || minor AS floor_version,
       served::BIGINT AS served_downloads
FROM coverage WHERE 100 * served >= 95 * total
QUALIFY row_number() OVER (PARTITION BY project, month ORDER BY major DESC, minor DESC) = 1"""

PLATFORM_BREAKDOWN = f"""
WITH {DOWNLOADS_CTE}
SELECT 3 AS depth, project, system_name, cpu, count(*) AS downloads,
       count(*) / sum(count(*)) OVER (PARTITION BY project, system_name) AS parent_share
FROM log GROUP BY project, system_name, cpu
UNION ALL
SELECT 2, project, system_name, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY project)
FROM log GROUP BY project, system_name
UNION ALL
SELECT 1, project, NULL, NULL, count(*), count(*) / sum(count(*)) OVER () FROM log GROUP BY project
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), NULL FROM log"""

INSTALLER_CI_MIX = """
SELECT project, details.installer.name AS installer, count(*) AS downloads,
       count(*) FILTER (details.ci) AS ci_downloads,
       count(*) FILTER (file.type = 'bdist_wheel') AS wheel_downloads,
       count(*) / sum(count(*)) OVER (PARTITION BY project) AS project_share
FROM file_downloads GROUP BY 1, 2"""

LATE_ARRIVAL_AUDIT = f"""
WITH {DOWNLOADS_CTE}, marked AS (
    SELECT file.project AS package, timestamp, arrived_at, max(timestamp) OVER (
        PARTITION BY file.project ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM log WHERE file.project IS NOT NULL AND timestamp IS NOT NULL
)
SELECT package, count(*) AS downloads, max(timestamp) AS high_water_mark,
       count(*) FILTER (timestamp <= mark) AS behind_mark,
       count(*) FILTER (arrived_at > timestamp + INTERVAL 24 HOUR) AS over_a_day_late
FROM marked GROUP BY package"""
