"""SQL statements for the queries over raw JSON lines."""

from uptally.plans.common_sql import try_parse_json_sql, typed_json_value_sql

LINES_CTE = rf"""
lines AS (
    SELECT line_id, {try_parse_json_sql("line")} AS doc, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           CASE WHEN regexp_full_match(doc ->> '$.timestamp', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(doc ->> '$.timestamp', '%Y-%m-%dT%H:%M:%SZ') END AS time
    FROM download_lines
), members AS (
    SELECT line_id, key, json_type(doc, '/' || key) AS kind
    FROM (SELECT line_id, doc, unnest(json_keys(doc)) AS key FROM lines WHERE is_object)
)"""

VALIDATE_DOWNLOADS = f"""
WITH {LINES_CTE}, objects(prefix, keys) AS (VALUES
    ('', ['timestamp', 'country_code', 'url', 'project', 'file', 'details', 'tls_protocol',
          'tls_cipher']),
    ('file.', ['filename', 'project', 'version', 'type']),
    ('details.', ['installer', 'python', 'implementation', 'distro', 'system', 'cpu',
                  'openssl_version', 'setuptools_version', 'rustc_version', 'ci']),
    ('details.installer.', ['name', 'version']),
    ('details.implementation.', ['name', 'version']),
    ('details.distro.', ['name', 'version', 'id', 'libc']),
    ('details.distro.libc.', ['lib', 'version']),
    ('details.system.', ['name', 'release'])
), fields AS (
    SELECT prefix, prefix || unnest(keys) AS path FROM objects
), checked AS (
    SELECT line_id, path, json_type(doc, '$.' || path) AS kind, CASE
        WHEN kind IS NULL THEN if(
            prefix <> '' AND json_type(doc, rtrim('$.' || prefix, '.')) = 'OBJECT', 'missing', NULL)
        WHEN kind = 'NULL' THEN NULL
        WHEN path = 'timestamp' THEN if(time IS NULL, 'wrong_type', NULL)
        WHEN kind <> CASE WHEN path || '.' IN (SELECT prefix FROM objects) THEN 'OBJECT'
                          WHEN path = 'details.ci' THEN 'BOOLEAN' ELSE 'VARCHAR' END
        THEN 'wrong_type' END AS problem
    FROM lines, fields WHERE is_object
)
SELECT line_id, path, problem FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT line_id, '$', 'malformed' FROM lines WHERE NOT is_object"""

LOAD_EVOLVING_SCHEMA = f"""
WITH {LINES_CTE}
SELECT line_id, {typed_json_value_sql("doc", "project", "VARCHAR")} AS project,
       TRY_CAST({typed_json_value_sql("doc", "http_status", "BIGINT", "UBIGINT")} AS BIGINT) AS http_status,
       {typed_json_value_sql("doc", "cache_hit", "BOOLEAN")}::BOOLEAN AS cache_hit,
       {typed_json_value_sql("doc", "elapsed", "BIGINT", "UBIGINT", "DOUBLE")}::DOUBLE AS elapsed
FROM lines WHERE is_object"""

ENFORCE_SCHEMA_CONTRACT = f"""
WITH {LINES_CTE}, drift AS (
    SELECT line_id, list(key ORDER BY key) AS keys FROM members
    WHERE kind <> 'NULL' AND key NOT IN (
        'timestamp', 'country_code', 'url', 'project', 'file', 'details', 'tls_protocol', 'tls_cipher')
    GROUP BY line_id
)
SELECT mode, line_id, {typed_json_value_sql("doc", "project", "VARCHAR")} AS project,
       {typed_json_value_sql("doc", "country_code", "VARCHAR")} AS country_code,
       coalesce(keys, []) AS dropped_keys
FROM lines LEFT JOIN drift USING (line_id), (VALUES ('discard_row'), ('discard_value')) modes(mode)
WHERE is_object AND (mode = 'discard_value' OR keys IS NULL)"""

INFER_COLUMN_TYPES = f"""
WITH {LINES_CTE}
SELECT key AS column_name, count(*) AS present_rows, count(filled) AS non_null_rows, CASE
           WHEN non_null_rows = 0 THEN 'all_null'
           WHEN bool_and(filled = 'BOOLEAN') THEN 'bool'
           WHEN bool_and(filled IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
           WHEN bool_and(filled IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
           WHEN bool_and(filled = 'VARCHAR') THEN 'text'
           WHEN bool_and(filled = 'OBJECT') OR bool_and(filled = 'ARRAY') THEN 'complex'
           ELSE 'mixed' END AS inferred_type,
       inferred_type NOT IN ('all_null', 'mixed') AS kept
FROM (SELECT key, nullif(kind, 'NULL') AS filled FROM members) GROUP BY key"""
