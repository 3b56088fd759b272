"""SQL statements for the ingestion and extract queries."""

from uptally.plans.common_sql import DOWNLOADS_CTE, TRACKED_PACKAGES_SUBQUERY
from uptally.plans.defaults import RUN_TIMES

DOWNLOADS_END_TO_END = f"""
WITH {DOWNLOADS_CTE}
SELECT project, week_start_date, year, version, country_code, python_version,
       count(*) AS weekly_download_sum
FROM log
WHERE file.project IN {TRACKED_PACKAGES_SUBQUERY} AND timestamp > '2024-08-05' AND timestamp <= '2025-02-14'
GROUP BY ALL"""

_INGEST_RUNS_CTE = "".join(f""", landed_{run_no} AS (
    FROM landed_{run_no - 1}
    UNION ALL
    SELECT file.project, {run_no}, timestamp, url, country_code, version
    FROM log
    WHERE file.project IN {TRACKED_PACKAGES_SUBQUERY} AND arrived_at <= '{run_time}' AND timestamp <= '{run_time}'
      AND timestamp > (SELECT coalesce(max(earlier.timestamp), '2024-08-05')
                       FROM landed_{run_no - 1} earlier WHERE earlier.package = log.file.project)
)""" for run_no, run_time in enumerate(RUN_TIMES, start=1))

INGEST_INCREMENTAL = f"""
WITH {DOWNLOADS_CTE}, landed_0 AS (
    SELECT project AS package, 0 AS run_no, timestamp, url, country_code, version FROM log LIMIT 0
){_INGEST_RUNS_CTE}
FROM landed_3"""

INGEST_OVERWRITE = f"""
WITH {DOWNLOADS_CTE}
SELECT file.project AS package, download_date, count(*) AS downloads,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM log
WHERE CASE WHEN file.project IN ('quorlframe', 'halvorux', 'fenquilo')
           THEN timestamp > '2024-11-01' AND timestamp <= '2025-02-01'
           WHEN file.project IN {TRACKED_PACKAGES_SUBQUERY}
           THEN timestamp > '2024-08-05' AND timestamp <= '2024-12-01' END
GROUP BY ALL"""

BACKFILL_DAILY_SLICES = f"""
WITH {DOWNLOADS_CTE}, runs AS (
    SELECT project, timestamp, if(timestamp < '2024-10-01 06:00', 1, 2) AS run_no
    FROM log WHERE project IN {TRACKED_PACKAGES_SUBQUERY} AND timestamp >= '2024-08-13' AND timestamp < '2025-02-14'
), anchored AS (
    SELECT *, (SELECT coalesce(max(timestamp), '2024-08-13') FROM runs earlier
               WHERE earlier.run_no < runs.run_no) AS anchor
    FROM runs
)
SELECT run_no, ((epoch_us(timestamp) - epoch_us(anchor)) // 86400000000)::INT AS slice_no, project,
       anchor + to_days(slice_no) AS slice_start, count(*) AS downloads
FROM anchored GROUP BY run_no, slice_no, project, anchor"""

EXPORT_DAILY_PARQUET = f"""
WITH {DOWNLOADS_CTE}, wanted AS (
    SELECT package, DATE '2024-12-01' + n::INT AS download_date FROM tracked_packages, range(31) t(n)
)
SELECT package, wanted.download_date, coalesce(downloads, 0) AS row_count, row_count > 0 AS landed
FROM wanted LEFT JOIN days ON project = package AND days.download_date = wanted.download_date"""

EXTRACT_PROJECT_RANGE = f"""
WITH {DOWNLOADS_CTE}, own AS (
    SELECT timestamp, country_code, url, file.filename, details.installer.name AS installer,
           details.python
    FROM log WHERE project = 'quorlframe'
)
FROM own WHERE timestamp >= '2024-08-05' AND timestamp < '2025-02-01'
UNION ALL
FROM own WHERE timestamp >= '2025-01-01' AND timestamp < '2025-02-14'"""

EXTRACT_DAY_FLATTENED = f"""
WITH {DOWNLOADS_CTE}
SELECT timestamp, country_code, url, project,
       file.filename AS file__filename, file.project AS file__project,
       file.version AS file__version, file.type AS file__type,
       details.installer.name AS details__installer__name,
       details.installer.version AS details__installer__version,
       details.python AS details__python,
       details.implementation.name AS details__implementation__name,
       details.implementation.version AS details__implementation__version,
       details.distro.name AS details__distro__name,
       details.distro.version AS details__distro__version,
       details.distro.id AS details__distro__id,
       to_json(details.distro.libc)::VARCHAR AS details__distro__libc,
       details.system.name AS details__system__name,
       details.system.release AS details__system__release,
       details.cpu AS details__cpu, details.openssl_version AS details__openssl_version,
       details.setuptools_version AS details__setuptools_version,
       details.rustc_version AS details__rustc_version, details.ci AS details__ci,
       tls_protocol, tls_cipher
FROM log WHERE project = 'quorlframe' AND download_date = '2024-10-01'"""

SERIALIZE_NESTED = f"""
WITH {DOWNLOADS_CTE}
SELECT timestamp, project, to_json(file)::VARCHAR AS file_json,
       to_json(details)::VARCHAR AS details_json
FROM log"""

_REPAIR_RUN_VALUES = ", ".join(
    f"({run_no}, TIMESTAMP '{run_time}')"
    for run_no, run_time in enumerate(RUN_TIMES, start=1)
)

REPAIR_LATE_DOWNLOADS = f"""
WITH {DOWNLOADS_CTE}, seen AS (
    SELECT file.project AS package, download_date, timestamp,
           (SELECT min(run) FROM (VALUES {_REPAIR_RUN_VALUES}) runs(run, ends)
            WHERE arrived_at <= ends AND timestamp <= ends) AS run
    FROM log WHERE file.project IN {TRACKED_PACKAGES_SUBQUERY} AND timestamp > '2024-08-05'
), judged AS (
    SELECT *, timestamp <= max(timestamp) OVER (
        PARTITION BY package ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
    FROM seen WHERE run IS NOT NULL
)
SELECT package, download_date, count(*) AS downloads, count(*) FILTER (late) AS recovered,
       max(run) FILTER (late) AS repaired_in
FROM judged GROUP BY 1, 2"""
