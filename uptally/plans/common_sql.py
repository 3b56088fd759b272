"""Pieces shared by the ``*_sql`` modules.

Those modules restate the queries beside them in DuckDB's SQL, in the plainest way and with the
default parameters. The tests compare each query with its statement.
"""

DOWNLOADS_CTE = """
log AS (
    SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp,
                      timezone('UTC', arrived_at) AS arrived_at),
           timezone('UTC', file_downloads.timestamp)::DATE AS download_date,
           date_trunc('week', download_date)::DATE AS week_start_date,
           year(download_date) AS year,
           details.system.name AS system_name,
           details.system.release AS system_release,
           file.version AS version,
           details.cpu AS cpu,
           CASE WHEN details.python IS NOT NULL
                THEN split_part(details.python, '.', 1) || '.' || split_part(details.python, '.', 2)
           END AS python_version
    FROM file_downloads
), dated AS (
    SELECT * FROM log WHERE project IS NOT NULL AND timestamp IS NOT NULL
), days AS (
    SELECT project, download_date, count(*) AS downloads FROM dated GROUP BY ALL
)"""

TRACKED_PACKAGES_SUBQUERY = "(SELECT package FROM tracked_packages)"

EVENTS_CTE = """
first_polls AS (
    SELECT * REPLACE (timezone('UTC', created_at) AS created_at,
                      timezone('UTC', polled_at) AS polled_at)
    FROM repo_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY repo_events.polled_at) = 1
)"""

WEEKS_CTE = "weeks AS (SELECT DATE '2024-08-05' + 7 * n::INT AS week_start_date FROM range(28) t(n))"


def try_parse_json_sql(column: str) -> str:
    """The column as JSON, or null where it is malformed."""
    return f"TRY_CAST({column} AS JSON)"


def elements(json: str) -> str:
    """The elements of a JSON array as a list, or null for any other value."""
    return (
        f"CASE WHEN json_type({json}) = 'ARRAY' THEN json_extract({json}, '$[*]') END"
    )


def typed_json_value_sql(json: str, key: str, *json_types: str) -> str:
    """The text of an object's value if that has one of the JSON types."""
    allowed = ", ".join(f"'{name}'" for name in json_types)
    return f"(CASE WHEN json_type({json}, '$.{key}') IN ({allowed}) THEN {json} ->> '$.{key}' END)"
