"""SQL statements for the output of the streaming queries once all input is processed."""

from uptally.plans.accounts_sql import VERSIONS_CTE
from uptally.plans.common_sql import (
    EVENTS_CTE,
    DOWNLOADS_CTE,
    TRACKED_PACKAGES_SUBQUERY,
    typed_json_value_sql,
)
from uptally.plans.lines_sql import LINES_CTE
from uptally.plans.reports_sql import DAILY_STATS

STREAM_INGEST = f"""
WITH {DOWNLOADS_CTE}
SELECT file.project AS package, download_date, count(*) AS downloads,
       max(timestamp) AS last_timestamp
FROM log WHERE file.project IN {TRACKED_PACKAGES_SUBQUERY} GROUP BY ALL"""

STREAM_DAILY_STATS = DAILY_STATS

STREAM_DAILY_COUNTS_WITH_CUTOFF = f"""
WITH {DOWNLOADS_CTE}
SELECT project, download_date, count(*) FILTER (arrived_at::DATE - download_date < 2) AS downloads,
       count(*) FILTER (arrived_at::DATE - download_date >= 2) AS too_late
FROM log WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

STREAM_HOURLY_DOWNLOADS = f"""
WITH {DOWNLOADS_CTE}
SELECT project, date_trunc('hour', timestamp) AS hour, count(*) AS downloads FROM dated
WHERE arrived_at < date_trunc('hour', timestamp) + INTERVAL '14 days 1 hour' GROUP BY ALL"""

STREAM_DOWNLOAD_LINES = f"""
WITH {LINES_CTE}
SELECT line_id,
       CASE WHEN NOT is_object THEN 'malformed' WHEN time IS NULL THEN 'bad_timestamp'
            WHEN {typed_json_value_sql("doc", "project", "VARCHAR")} IS NULL THEN 'bad_project'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', time, NULL) AS timestamp,
       if(outcome = 'loaded', doc ->> '$.project', NULL) AS project
FROM lines"""

STREAM_REPO_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT id, coalesce(type, 'unknown') AS table_name, repository_owner, repository_name, actor_login,
       created_at, polled_at
FROM first_polls"""

STREAM_REPLICA_MERGE = f"""
WITH {VERSIONS_CTE} SELECT id, name, amount, flag, updated, committed_at FROM accounts"""
