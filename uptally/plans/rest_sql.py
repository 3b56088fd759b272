"""SQL statements for the queries over recorded REST responses."""

from uptally.plans.common_sql import elements, try_parse_json_sql, typed_json_value_sql
from uptally.plans.defaults import RUN_TIMES

_RESPONSES_CTE = f"""
responses AS (
    SELECT *, CASE WHEN status = 200 THEN {try_parse_json_sql("body")} END AS doc,
           nullif(regexp_extract(link_header, '<([^>]*)>; *rel="next"', 1), '') AS header_next,
           nullif(doc ->> '$.next', '') AS body_next,
           nullif(doc ->> '$.cursors.next', '') AS cursor_next,
           json_extract(doc, CASE WHEN resource IN ('story', 'story_comments') THEN '$.hits'
                                  WHEN resource IN ('releases', 'profile') THEN '$'
                                  ELSE '$.data' END) AS data
    FROM rest_pages
), records AS (
    FROM (SELECT response_id, resource, unnest(items) AS item,
                 (generate_subscripts(items, 1) - 1)::INT AS position
          FROM (SELECT *, coalesce({elements("data")}, [data]) AS items FROM responses))
    WHERE json_type(item) = 'OBJECT'
), answers AS (
    FROM responses
    QUALIFY row_number() OVER (PARTITION BY endpoint, page_token ORDER BY response_id DESC) = 1
)"""

_COMMENTS_URL_PREFIX = "'https://news.example/api/v1/search?tags=comment,story_'"

SELECT_RECORDS = f"""
WITH {_RESPONSES_CTE}
SELECT response_id, position, resource,
       if(resource = 'story', {typed_json_value_sql("item", "story_id", "BIGINT", "UBIGINT")},
          {typed_json_value_sql("item", "id", "BIGINT", "UBIGINT")})::BIGINT AS record_id,
       TRY_CAST(item ->> '$.updated_at' AS TIMESTAMP) AS updated_at,
       json_normalize(item)::VARCHAR AS record
FROM records"""

NEXT_PAGE_REQUESTS = f"""
WITH {_RESPONSES_CTE}, follow_ups AS (
    SELECT response_id, endpoint,
           TRY_CAST(regexp_extract(coalesce(page_token, '0'), '^[0-9]{{1,9}}$') AS BIGINT) AS n,
           CASE WHEN paginator IN ('json_link', 'json_response') THEN body_next
                WHEN paginator = 'header_link' THEN header_next
                WHEN paginator = 'auto' THEN coalesce(header_next, body_next)
                WHEN paginator = 'cursor' THEN cursor_next
                WHEN paginator = 'page_number' AND n + 1 < TRY_CAST(doc ->> '$.nbPages' AS DOUBLE)
                THEN (n + 1)::VARCHAR
                WHEN paginator = 'offset' AND n + 20 < TRY_CAST(doc ->> '$.total' AS DOUBLE)
                THEN (n + 20)::VARCHAR END AS next_token
    FROM responses WHERE list_max(json_array_length(doc, ['$', '$.hits', '$.data'])) > 0
)
SELECT response_id, endpoint, next_token, EXISTS (
           FROM rest_pages WHERE endpoint = follow_ups.endpoint AND page_token = next_token) AS fetched
FROM follow_ups WHERE next_token IS NOT NULL"""

APPLY_RESPONSE_RULES = f"""
WITH {_RESPONSES_CTE}, judged AS (
    SELECT response_id, body, doc, {elements("json_extract(doc, '$.data')")} AS items,
           CASE WHEN status = 404 THEN 1 WHEN contains(body, 'Not found') THEN 2
                WHEN status = 200 THEN 3 END AS rule_no,
           CASE WHEN rule_no < 3 THEN 'ignored' WHEN status < 400 THEN 'kept'
                ELSE 'failed' END AS outcome
    FROM responses
)
SELECT response_id, rule_no, outcome,
       coalesce(len(list_filter(items, lambda item: rule_no = 3 AND json_exists(item, '$.email'))),
                0)::INT AS removed_fields,
       CASE WHEN removed_fields > 0 THEN json_normalize(json_merge_patch(doc, json_object('data',
                list_transform(items, lambda item: if(json_type(item) = 'OBJECT',
                    json_merge_patch(item, '{{"email":null}}'), item)))))::VARCHAR
            WHEN outcome = 'kept' THEN judged.body END AS body
FROM judged"""

CHILD_REQUESTS = f"""
WITH {_RESPONSES_CTE}, parents AS (
    SELECT *, CASE WHEN (item ->> '$.story_id') IS NULL THEN 'missing_story_id'
                   WHEN NOT json_exists(item, '$.title') THEN 'missing_title' END AS problem
    FROM records WHERE resource = 'story'
)
SELECT response_id, position,
       if(problem IS NULL, {_COMMENTS_URL_PREFIX} || (item ->> '$.story_id'), NULL) AS url,
       if(problem IS NULL, item ->> '$.title', NULL) AS _story_title, problem
FROM parents"""

PROCESS_MEMBER_RECORDS = f"""
WITH {_RESPONSES_CTE}
SELECT response_id, position, (item ->> '$.id')::BIGINT AS member_id,
       lower(trim(item ->> '$.username', ' ')) AS username,
       if(contains(item ->> '$.email', '@'), split_part(item ->> '$.email', '@', -1), NULL)
           AS email_domain
FROM records
WHERE resource = 'members' AND {typed_json_value_sql("item", "active", "BOOLEAN")} = 'true' AND username <> ''"""

CRAWL_REST_ENDPOINTS = f"""
WITH RECURSIVE {_RESPONSES_CTE}, links AS MATERIALIZED (
    SELECT endpoint, page_token, response_id, coalesce(header_next, body_next, cursor_next) AS onward,
           len(coalesce({elements("doc")}, {elements("json_extract(doc, '$.data')")})) AS size
    FROM answers
), walk AS (
    SELECT DISTINCT endpoint, NULL::VARCHAR AS token, []::VARCHAR[] AS asked, 0 AS pages,
           0::BIGINT AS records, NULL::VARCHAR AS stop_reason
    FROM rest_pages WHERE paginator IN ('json_link', 'header_link', 'cursor', 'auto')
    UNION ALL
    SELECT walk.endpoint, onward, list_append(asked, onward), pages + (size IS NOT NULL)::INT,
           records + coalesce(size, 0),
           CASE WHEN response_id IS NULL THEN 'missing' WHEN size IS NULL THEN 'failed'
                WHEN size = 0 THEN 'empty' WHEN onward IS NULL THEN 'finished'
                WHEN list_contains(asked, onward) THEN 'loop' END
    FROM walk LEFT JOIN links
      ON links.endpoint = walk.endpoint AND page_token IS NOT DISTINCT FROM token
    WHERE stop_reason IS NULL
)
SELECT endpoint, pages, records, stop_reason FROM walk WHERE stop_reason IS NOT NULL"""

LOAD_REST_NEWS_SEARCH = f"""
WITH RECURSIVE {_RESPONSES_CTE}, filled AS MATERIALIZED (
    SELECT endpoint, page_token, json_extract(doc, '$.hits[*]') AS hits,
           TRY_CAST(doc ->> '$.nbPages' AS DOUBLE) AS announced
    FROM answers WHERE len(hits) > 0
), walk AS (
    SELECT endpoint, 0 AS page, hits, announced FROM filled WHERE page_token IS NULL
    UNION ALL
    SELECT filled.endpoint, page + 1, filled.hits, filled.announced
    FROM walk JOIN filled ON filled.endpoint = walk.endpoint AND page_token = (page + 1)::VARCHAR
    WHERE walk.announced > page + 1
), listed AS (
    FROM (SELECT endpoint, unnest(hits) AS hit FROM walk) WHERE json_type(hit) = 'OBJECT'
)
SELECT story.endpoint AS story_endpoint, (story.hit ->> '$.story_id')::BIGINT AS story_id,
       (note.hit ->> '$.id')::BIGINT AS comment_id, note.hit ->> '$.comment_text' AS comment_text,
       story.hit ->> '$.title' AS _story_title
FROM listed story JOIN listed note ON note.endpoint = {_COMMENTS_URL_PREFIX} || (story.hit ->> '$.story_id')
WHERE story.endpoint IN (SELECT endpoint FROM rest_pages WHERE resource = 'story')"""

LOAD_REST_RELEASE_ASSETS = f"""
WITH RECURSIVE {_RESPONSES_CTE}, filled AS MATERIALIZED (
    SELECT endpoint, page_token, fetched_at, header_next, {elements("doc")} AS items
    FROM answers WHERE len(items) > 0
), walk AS (
    SELECT DISTINCT endpoint, '' AS token FROM rest_pages WHERE resource = 'releases'
    UNION
    SELECT endpoint, header_next FROM walk JOIN filled USING (endpoint) WHERE coalesce(page_token, '') = token
), releases AS (
    SELECT endpoint, (item ->> '$.id')::BIGINT AS release_id, item ->> '$.tag' AS tag,
           json_extract(item, '$.assets[*]') AS assets
    FROM (SELECT endpoint, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM walk JOIN filled USING (endpoint) WHERE coalesce(page_token, '') = token)
    WHERE release_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, release_id ORDER BY fetched_at DESC, place DESC) = 1
)
SELECT endpoint, release_id, tag, (generate_subscripts(assets, 1) - 1)::INT AS position,
       unnest(assets) ->> '$.name' AS name
FROM releases"""

_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"
_TICKET_RUNS_CTE = "".join(f""", answers_{run} AS (
    SELECT endpoint, since, page_token, {elements("(doc -> '$.results')")} AS results,
           nullif({typed_json_value_sql("doc", "next", "VARCHAR", "BIGINT", "UBIGINT")}, '') AS next
    FROM polls
    WHERE timezone('UTC', fetched_at) <= '{run_time}'
      AND since = (SELECT coalesce(strftime(max(updated_at), {_TIMESTAMP_FORMAT}), '2024-01-25T11:21:28Z')
                   FROM stored_{run - 1} stored WHERE stored.endpoint = polls.endpoint)
    QUALIFY row_number() OVER (PARTITION BY endpoint, page_token ORDER BY response_id DESC) = 1
), pages_{run} AS (
    SELECT *, []::VARCHAR[] AS asked FROM answers_{run} WHERE page_token IS NULL
    UNION ALL
    SELECT page.endpoint, page.since, page.next, answer.results, answer.next, list_append(asked, page.next)
    FROM pages_{run} page
    LEFT JOIN answers_{run} answer ON answer.endpoint = page.endpoint AND answer.page_token = page.next
    WHERE len(page.results) > 0 AND NOT list_contains(asked, page.next)
), records_{run} AS (
    SELECT endpoint, TRY_CAST({typed_json_value_sql("item", "id", "BIGINT", "UBIGINT")} AS BIGINT) AS id,
           try_strptime(item ->> '$.updated_at', {_TIMESTAMP_FORMAT}) AS updated_at,
           {typed_json_value_sql("item", "title", "VARCHAR")} AS title, {typed_json_value_sql("item", "state", "VARCHAR")} AS state,
           {run} AS run_no, since, [len(asked), place] AS read_at
    FROM (SELECT *, json_extract(unnest(results), '$.item') AS item, generate_subscripts(results, 1) AS place
          FROM pages_{run} WHERE endpoint NOT IN (SELECT endpoint FROM pages_{run} WHERE results IS NULL))
    WHERE id IS NOT NULL AND strftime(updated_at, {_TIMESTAMP_FORMAT}) = (item ->> '$.updated_at')
), stored_{run} AS (
    FROM (FROM stored_{run - 1} UNION ALL FROM records_{run} WHERE strftime(updated_at, {_TIMESTAMP_FORMAT}) >= since)
    QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY updated_at DESC, run_no, read_at DESC) = 1
)""" for run, run_time in enumerate(RUN_TIMES, start=1))

LOAD_REST_INCREMENTAL = f"""
WITH RECURSIVE polls AS (
    SELECT *, CASE WHEN status = 200 THEN {try_parse_json_sql("body")} END AS doc FROM rest_polls
    WHERE endpoint IN (SELECT endpoint FROM rest_polls WHERE resource = 'tickets')
), stored_0 AS (
    SELECT '' AS endpoint, 0::BIGINT AS id, NULL::TIMESTAMP AS updated_at, '' AS title, '' AS state, 0 AS run_no,
           '' AS since, [0::BIGINT] AS read_at LIMIT 0
){_TICKET_RUNS_CTE}
SELECT * EXCLUDE (read_at) FROM stored_3"""
