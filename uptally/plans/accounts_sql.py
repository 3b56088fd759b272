"""Reference SQL for the queries over the versioned accounts table."""

from uptally.plans.defaults import RUN_TIMES

VERSIONS_CTE = """
versions AS (
    SELECT * REPLACE (timezone('UTC', created) AS created, timezone('UTC', updated) AS updated,
                      timezone('UTC', committed_at) AS committed_at)
    FROM account_versions
), accounts AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC) = 1
)"""


def build_cursor_run_ctes(cursor_expr: str, predicate: str = "true") -> str:
    """Build one CTE per incremental run on ``cursor_expr``; the last, ``loaded_3``, has all loaded rows."""
    run_ctes = "".join(f""", loaded_{run_no} AS (
    FROM loaded_{run_no - 1}
    UNION ALL
    SELECT source.*, {run_no}
    FROM (SELECT *, {cursor_expr} AS place FROM versions WHERE committed_at <= '{run_time}'
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC) = 1) source,
         (SELECT max(place) AS mark FROM loaded_{run_no - 1})
    WHERE {predicate} AND (mark IS NULL OR place > mark OR place = mark AND NOT EXISTS (
        FROM loaded_{run_no - 1} held WHERE held.id = source.id AND held.place = mark))
)""" for run_no, run_time in enumerate(RUN_TIMES, start=1))
    empty_query = f"SELECT *, {cursor_expr} AS place, 0 AS run_no FROM versions LIMIT 0"
    return f"{VERSIONS_CTE}, loaded_0 AS ({empty_query}){run_ctes}"


REPLICATE_TYPED_TABLE = f"""
WITH {VERSIONS_CTE}
SELECT id, uid, small::INT AS small, amount, TRY_CAST(ratio::VARCHAR AS DECIMAL(38, 9)) AS ratio,
       name, raw, created, due_date, time_of_day, doc, flag, to_json(tags)::VARCHAR AS tags
FROM accounts"""

_REVISION_EXPR = r"""CASE WHEN regexp_full_match(revision, '\d{1,9}\.\d{1,9}')
THEN split_part(revision, '.', 1)::BIGINT * 1000000000 + split_part(revision, '.', 2)::BIGINT END"""

REPLICATE_CUSTOM_CURSOR = f"""
WITH {build_cursor_run_ctes(_REVISION_EXPR, "place IS NOT NULL")} SELECT id, run_no, revision, amount FROM loaded_3"""

AUDIT_REPLICA_GAPS = f"""
WITH {build_cursor_run_ctes("updated")}, held AS (
    FROM loaded_3 QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC) = 1
), wanted AS (
    FROM versions WHERE committed_at <= '2025-02-14'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC) = 1
)
SELECT id, if(run_no IS NULL, 'missing', 'stale') AS problem,
       CASE WHEN problem = 'stale' THEN list_filter([
           if(wanted.name IS DISTINCT FROM held.name, 'name', NULL),
           if(wanted.amount IS DISTINCT FROM held.amount, 'amount', NULL),
           if(wanted.flag IS DISTINCT FROM held.flag, 'flag', NULL),
           if(wanted.updated IS DISTINCT FROM held.updated, 'updated', NULL)
       ], lambda found: found IS NOT NULL) END AS stale_columns
FROM wanted LEFT JOIN held USING (id) WHERE problem = 'missing' OR len(stale_columns) > 0"""

EXTRACT_NEWEST_CHUNK = f"""
WITH {VERSIONS_CTE}
SELECT id, (row_number() OVER (ORDER BY updated DESC, id))::INT AS position, updated, name, amount
FROM accounts WHERE updated >= '2024-02-01' AND updated < '2025-02-01' QUALIFY position <= 10"""

EXTRACT_CURSOR_WINDOW = f"""
WITH {VERSIONS_CTE}
SELECT 'rising' AS extract_name, id, updated, name, amount FROM accounts
WHERE updated >= '2024-09-30 23:59:59' AND updated < '2024-11-30 23:59:59'
UNION ALL
SELECT 'falling', id, updated, name, amount FROM accounts
WHERE updated > '2024-09-30 23:59:59' AND updated <= '2024-11-30 23:59:59'
UNION ALL
SELECT 'first_load', id, updated, name, amount FROM accounts"""

UPLOAD_VIA_CSV = f"""
WITH {VERSIONS_CTE}
SELECT id, committed_at, small, amount, ratio, name, raw, updated, due_date, doc, flag FROM versions"""

COERCE_DECIMALS = rf"""
WITH {VERSIONS_CTE}, read AS (
    SELECT *, regexp_full_match(amount_text, ' *[+-]?\d+(\.\d+)? *') AS readable,
           if(readable, TRY_CAST(amount_text AS DECIMAL(38, 2)), NULL) AS from_text,
           TRY_CAST(ratio::VARCHAR AS DECIMAL(38, 2)) AS from_ratio
    FROM versions
)
SELECT id, committed_at, TRY_CAST(from_text AS DECIMAL(12, 2)) AS text_value,
       CASE WHEN amount_text IS NULL THEN 'null' WHEN NOT readable THEN 'unreadable'
            WHEN text_value IS NULL THEN 'overflow' ELSE 'ok' END AS text_status,
       TRY_CAST(from_ratio AS DECIMAL(12, 2)) AS ratio_value,
       CASE WHEN ratio IS NULL THEN 'null' WHEN NOT isfinite(ratio) THEN 'unreadable'
            WHEN ratio_value IS NULL THEN 'overflow' ELSE 'ok' END AS ratio_status
FROM read"""

UNWRAP_JSON = rf"""
WITH {VERSIONS_CTE}
SELECT id, committed_at, nullif(regexp_replace(doc, '"(.*)"', '\1', 'g'), 'null') AS doc_unwrapped
FROM versions"""

_MASK_TEMPLATE = """CASE WHEN {0} IS NULL THEN 'None' WHEN length({0}) < 3 THEN '*****'
                  ELSE left({0}, 1) || '*****' || right({0}, 1) END AS {0}"""

MASK_SENSITIVE = f"""
WITH {VERSIONS_CTE}
SELECT id, committed_at, {_MASK_TEMPLATE.format("username")}, {_MASK_TEMPLATE.format("api_key")}, name
FROM versions"""

_RUN_TIME_LITERALS = ", ".join(f"TIMESTAMP '{run_time}'" for run_time in RUN_TIMES)

KEEP_ROW_HISTORY = f"""
WITH {VERSIONS_CTE}, extracts AS (
    SELECT id, username, small, doc, flag, run FROM versions, range(1, {len(RUN_TIMES) + 1}) runs(run)
    WHERE committed_at <= [{_RUN_TIME_LITERALS}][run]
    QUALIFY row_number() OVER (PARTITION BY id, run ORDER BY committed_at DESC) = 1
), stretches AS (
    SELECT *, run - row_number() OVER (PARTITION BY id, username, small, doc ORDER BY run) AS stretch
    FROM extracts WHERE flag
)
SELECT id, [{_RUN_TIME_LITERALS}][min(run)] AS valid_from, [{_RUN_TIME_LITERALS}][max(run) + 1] AS valid_to,
       username, small::INT AS small, doc
FROM stretches GROUP BY id, username, small, doc, stretch"""
