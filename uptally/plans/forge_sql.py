"""SQL queries over code forge GraphQL pages and repository events."""

from uptally.plans.common_sql import EVENTS_CTE, WEEKS_CTE, elements, try_parse_json_sql
from uptally.plans.defaults import RUN_TIMES

_REPOSITORY_COLUMNS = "repository_owner, repository_name"

_PAGES_CTE = f"""
responses AS (
    SELECT * EXCLUDE (body), {try_parse_json_sql("body")} AS doc,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_exists(doc, '$.errors') THEN 'api_error' END AS failure
    FROM (SELECT DISTINCT * FROM graphql_pages)
), usable AS (
    SELECT * EXCLUDE (list), {elements("list")} AS items
    FROM (SELECT *, json_extract(doc, '$.data.repository.' || node_type
                                      || if(node_type = 'stargazers', '.edges', '.nodes')) AS list,
                 json_extract_string(doc, '$.data.repository.' || node_type
                                          || '.pageInfo.endCursor') AS end_cursor
          FROM responses WHERE failure IS NULL)
), versions AS (
    SELECT *, CASE node_type WHEN 'stargazers' THEN item ->> '$.node.id'
                             WHEN 'forks' THEN item ->> '$.id' ELSE item ->> '$.number' END AS key
    FROM (SELECT {_REPOSITORY_COLUMNS}, node_type, fetched_at, page_id, unnest(items) AS item,
                 generate_subscripts(items, 1) AS place FROM usable)
    WHERE key IS NOT NULL
), latest AS (
    SELECT *, TRY_CAST(item ->> '$.createdAt' AS TIMESTAMP) AS created_at,
           TRY_CAST(item ->> '$.closedAt' AS TIMESTAMP) AS closed_at,
           TRY_CAST(item ->> '$.starredAt' AS TIMESTAMP) AS starred_at
    FROM versions QUALIFY row_number() OVER (
        PARTITION BY {_REPOSITORY_COLUMNS}, node_type, key
        ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
), listed_comments AS (
    SELECT {_REPOSITORY_COLUMNS}, node_type, key, page_id, unnest(nodes) AS note,
           generate_subscripts(nodes, 1) - 1 AS position
    FROM (SELECT *, json_extract(item, '$.comments.nodes[*]') AS nodes FROM latest
          WHERE node_type IN ('issues', 'pullRequests'))
)"""

_PRECEDING_ENTRIES_EXPR = """coalesce(sum(len(items)) OVER (
    PARTITION BY crawl_id ORDER BY fetched_at, page_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""

_TOTAL_COUNT_COLUMNS = """
coalesce(TRY_CAST(item ->> '$.reactions.totalCount' AS BIGINT), 0) AS reactions_total_count,
coalesce(TRY_CAST(item ->> '$.comments.totalCount' AS BIGINT), 0) AS comments_total_count"""

_HAS_REACTIONS = (
    "list_count(json_extract_string(note, '$.reactionGroups[*].createdAt')) > 0"
)


def _node_field_list_sql(json_expr: str, connection: str, field: str) -> str:
    nodes = elements(f"json_extract({json_expr}, '$.{connection}.nodes')")
    return f"list_transform({nodes}, lambda node: node ->> '$.{field}')"


SYNC_REPOSITORIES = f"""
WITH {_PAGES_CTE}
SELECT replace(node_type, 'pullRequests', 'pull_requests') AS table_name, {_REPOSITORY_COLUMNS},
       count(DISTINCT key) AS row_count
FROM versions WHERE page_id IN (SELECT page_id FROM usable QUALIFY {_PRECEDING_ENTRIES_EXPR} < 1000)
GROUP BY ALL"""

LOAD_ISSUES = f"""
WITH {_PAGES_CTE}
SELECT {_REPOSITORY_COLUMNS}, key::BIGINT AS number, item ->> '$.title' AS title, item ->> '$.body' AS body,
       item ->> '$.state' AS state, item ->> '$.author.login' AS author_login, created_at,
       TRY_CAST(item ->> '$.updatedAt' AS TIMESTAMP) AS updated_at, closed_at, {_TOTAL_COUNT_COLUMNS},
       {_node_field_list_sql("item", "comments", "id")} AS comment_ids
FROM latest WHERE node_type = 'issues'"""

LOAD_PULL_REQUESTS = f"""
WITH {_PAGES_CTE}
SELECT {_REPOSITORY_COLUMNS}, key::BIGINT AS number, item ->> '$.url' AS url, item ->> '$.title' AS title,
       item ->> '$.state' AS state, TRY_CAST(item ->> '$.closed' AS BOOLEAN) AS closed,
       item ->> '$.author.login' AS author_login,
       item ->> '$.authorAssociation' AS author_association, created_at, closed_at, {_TOTAL_COUNT_COLUMNS},
       {_node_field_list_sql("item", "reactions", "content")} AS reaction_contents
FROM latest WHERE node_type = 'pullRequests'"""

LOAD_STARGAZERS = f"""
WITH {_PAGES_CTE}
SELECT {_REPOSITORY_COLUMNS}, key AS id, item ->> '$.node.login' AS login, item ->> '$.node.name' AS name,
       starred_at
FROM latest WHERE node_type = 'stargazers'"""

LOAD_FORKS = f"""
WITH {_PAGES_CTE}
SELECT {_REPOSITORY_COLUMNS}, key AS id, created_at, item ->> '$.owner.id' AS owner_id,
       item ->> '$.owner.login' AS owner_login
FROM latest WHERE node_type = 'forks'"""

LOAD_ISSUE_COMMENTS = f"""
WITH {_PAGES_CTE}, slots AS (
    SELECT lookup_id, page_id, doc, unnest(json_keys(doc, '$.data')) AS slot
    FROM (SELECT *, {try_parse_json_sql("body")} AS doc FROM reaction_pages WHERE status = 200)
    WHERE NOT json_exists(doc, '$.errors')
), answers AS (
    SELECT page_id, json_extract(doc, '$.data.' || slot) AS answer, answer ->> '$.id' AS about
    FROM slots WHERE slot LIKE 'node%' QUALIFY row_number() OVER (
        PARTITION BY page_id, about ORDER BY lookup_id DESC, slot[6:]::INT DESC) = 1
)
SELECT {_REPOSITORY_COLUMNS}, node_type, key::BIGINT AS number, position::INT AS position,
       note ->> '$.id' AS comment_id, note ->> '$.author.login' AS author_login,
       TRY_CAST(note ->> '$.createdAt' AS TIMESTAMP) AS created_at, note ->> '$.body' AS body,
       if(about IS NULL, NULL, coalesce((answer ->> '$.reactions.totalCount')::BIGINT, 0))
           AS reactions_total_count,
       {_node_field_list_sql("answer", "reactions", "content")} AS reaction_contents
FROM listed_comments LEFT JOIN answers
  ON answers.page_id = listed_comments.page_id AND about = if({_HAS_REACTIONS}, note ->> '$.id', NULL)"""

EXPORT_NEWEST_ISSUES = f"""
WITH {_PAGES_CTE}, last_crawls AS (
    FROM usable WHERE node_type = 'issues' QUALIFY crawl_id = first_value(crawl_id) OVER (
        PARTITION BY {_REPOSITORY_COLUMNS} ORDER BY fetched_at DESC, page_id DESC)
)
SELECT {_REPOSITORY_COLUMNS}, key::BIGINT AS number, item ->> '$.title' AS title,
       item ->> '$.state' AS state, TRY_CAST(item ->> '$.createdAt' AS TIMESTAMP) AS created_at
FROM versions WHERE page_id IN (SELECT page_id FROM last_crawls QUALIFY {_PRECEDING_ENTRIES_EXPR} < 100)
QUALIFY row_number() OVER (
    PARTITION BY {_REPOSITORY_COLUMNS}, key ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1"""

COMMENT_REACTION_REQUESTS = f"""
WITH {_PAGES_CTE}, notes AS (
    SELECT page_id, unnest(nodes) AS note, generate_subscripts(nodes, 1) AS place
    FROM (SELECT page_id, flatten(list_transform(
                     items, lambda item: json_extract(item, '$.comments.nodes[*]'))) AS nodes
          FROM usable WHERE node_type IN ('issues', 'pullRequests'))
), wanted AS (
    SELECT page_id, note ->> '$.id' AS id,
           row_number() OVER (PARTITION BY page_id ORDER BY min(place)) - 1 AS n
    FROM notes WHERE id IS NOT NULL AND {_HAS_REACTIONS} GROUP BY 1, 2
)
SELECT page_id, (n // 50)::INT AS batch_no, list(id ORDER BY n) AS comment_ids
FROM wanted GROUP BY ALL"""

GRAPHQL_PAGE_REPORT = f"""
WITH {_PAGES_CTE}, ok AS (
    SELECT page_id, len(items)::INT AS entries, end_cursor,
           coalesce((doc ->> '$.data.rateLimit.cost')::BIGINT, 0) AS cost,
           coalesce((doc ->> '$.data.rateLimit.remaining')::BIGINT, 0) AS remaining
    FROM usable WHERE items IS NOT NULL
)
SELECT page_id, coalesce(failure, if(entries IS NULL, 'malformed', 'ok')) AS outcome,
       entries, end_cursor, cost, remaining
FROM responses LEFT JOIN ok USING (page_id)"""

_CRAWLS_CTE = f"""
RECURSIVE {_PAGES_CTE}, links AS MATERIALIZED (
    SELECT crawl_id, page_id, page_after, end_cursor, len(items) AS size
    FROM usable WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page_after ORDER BY page_id DESC) = 1
), walk AS (
    SELECT crawl_id, end_cursor, size, [page_id] AS seen FROM links WHERE page_after IS NULL
    UNION ALL
    SELECT links.crawl_id, links.end_cursor, links.size, list_append(seen, page_id)
    FROM walk JOIN links ON links.crawl_id = walk.crawl_id AND page_after = walk.end_cursor
    WHERE walk.size > 0 AND NOT list_contains(seen, page_id)
), crawls AS (
    SELECT crawl_id, count(size)::INT AS pages, coalesce(sum(size), 0)::BIGINT AS entries,
           coalesce(min(size) = 0, false) AS complete,
           if(complete, NULL, last(end_cursor ORDER BY len(seen))) AS resume_after
    FROM (SELECT DISTINCT crawl_id FROM graphql_pages) LEFT JOIN walk USING (crawl_id) GROUP BY crawl_id
)"""

AUDIT_CURSOR_CHAINS = f"WITH {_CRAWLS_CTE} FROM crawls"

RATE_LIMIT_USAGE = f"""
WITH {_PAGES_CTE}
SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, {_REPOSITORY_COLUMNS}, node_type, count(*) AS calls,
       count(failure) AS failed_calls,
       coalesce(sum((doc ->> '$.data.rateLimit.cost')::BIGINT), 0)::BIGINT AS cost,
       min((doc ->> '$.data.rateLimit.remaining')::BIGINT) AS lowest_remaining
FROM responses GROUP BY 1, 2, 3, 4"""

WITHDRAWN_STARS = f"""
WITH {_CRAWLS_CTE}, proofs AS (
    SELECT {_REPOSITORY_COLUMNS}, min(fetched_at) AS started FROM graphql_pages JOIN crawls USING (crawl_id)
    WHERE complete AND node_type = 'stargazers' GROUP BY {_REPOSITORY_COLUMNS}, crawl_id
)
SELECT {_REPOSITORY_COLUMNS}, key AS id, item ->> '$.node.login' AS login,
       timezone('UTC', fetched_at) AS last_seen_at, timezone('UTC', max(started)) AS gone_by
FROM latest JOIN proofs USING ({_REPOSITORY_COLUMNS})
WHERE node_type = 'stargazers' AND fetched_at < started GROUP BY 1, 2, 3, 4, 5"""

_EVENT_RUNS_CTE = "".join(f""", loaded_{run_no} AS (
    FROM loaded_{run_no - 1}
    UNION ALL
    SELECT *, {run_no} FROM first_polls seen
    WHERE polled_at <= '{run_time}' AND id NOT IN (SELECT id FROM loaded_{run_no - 1}) AND created_at >= (
        SELECT coalesce(max(created_at), '1970-01-01') FROM loaded_{run_no - 1}
        WHERE repository_owner = seen.repository_owner AND repository_name = seen.repository_name)
)""" for run_no, run_time in enumerate(RUN_TIMES, start=1))

LOAD_REPO_EVENTS = f"""
WITH {EVENTS_CTE}, loaded_0 AS (SELECT *, 0 AS run_no FROM first_polls LIMIT 0){_EVENT_RUNS_CTE}
SELECT id, coalesce(type, 'unknown') AS table_name, {_REPOSITORY_COLUMNS}, created_at, actor_login, run_no
FROM loaded_3"""

NORMALIZE_EVENT_COMMITS = f"""
WITH {EVENTS_CTE}, commits AS (
    SELECT id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT id, json_extract({try_parse_json_sql("payload")}, '$.commits[*]') AS items FROM first_polls)
)
SELECT id AS event_id, (place - 1)::INT AS position, item ->> '$.sha' AS sha,
       item ->> '$.message' AS message, (item ->> '$.distinct')::BOOLEAN AS is_distinct,
       item ->> '$.author.name' AS author__name, item ->> '$.author.contact' AS author__contact
FROM commits"""

BIND_CURSOR_PARAMS = f"""
SELECT {_REPOSITORY_COLUMNS},
       'https://api.forge.example/repos/'
           || replace(url_encode(repository_owner || '/' || repository_name), '%2F', '/')
           || '/events' AS url,
       strftime(coalesce(timezone('UTC', max(created_at)), TIMESTAMP '1970-01-01'),
                '%Y-%m-%dT%H:%M:%SZ') AS since_param,
       '2025-02-14T00:00:00Z' AS until_param, '100' AS per_page
FROM (FROM repo_events UNION ALL BY NAME FROM tracked_packages)
WHERE repository_owner IS NOT NULL AND repository_name IS NOT NULL GROUP BY 1, 2"""

STAR_HISTORY = f"""
WITH {_PAGES_CTE}, counts AS (
    SELECT {_REPOSITORY_COLUMNS}, date_trunc('month', starred_at)::DATE AS month, count(*) AS n
    FROM latest WHERE node_type = 'stargazers' AND starred_at IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT {_REPOSITORY_COLUMNS},
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM counts GROUP BY 1, 2
)
SELECT {_REPOSITORY_COLUMNS}, month, coalesce(n, 0) AS new_stars,
       (sum(n) OVER (PARTITION BY {_REPOSITORY_COLUMNS} ORDER BY month))::BIGINT AS total_stars
FROM grid LEFT JOIN counts USING ({_REPOSITORY_COLUMNS}, month)"""

ISSUE_FIRST_RESPONSE = f"""
WITH {_PAGES_CTE}, timings AS (
    SELECT {_REPOSITORY_COLUMNS}, node_type, key, item ->> '$.state' AS state, created_at, closed_at,
           min(said_at) FILTER (said_at >= created_at AND NOT ends_with(login, '[bot]')
                                AND login IS DISTINCT FROM (item ->> '$.author.login')) AS answered_at
    FROM latest LEFT JOIN (
        SELECT *, note ->> '$.author.login' AS login,
               TRY_CAST(note ->> '$.createdAt' AS TIMESTAMP) AS said_at
        FROM listed_comments) USING ({_REPOSITORY_COLUMNS}, node_type, key)
    WHERE node_type IN ('issues', 'pullRequests') GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT {_REPOSITORY_COLUMNS}, node_type, count(*) AS threads, count(answered_at) AS answered,
       count(*) FILTER (state = 'MERGED') AS merged,
       median(epoch(answered_at) - epoch(created_at)) AS median_response_seconds,
       median(epoch(closed_at) - epoch(created_at)) AS median_close_seconds
FROM timings GROUP BY 1, 2, 3"""

ISSUE_BACKLOG = f"""
WITH {_PAGES_CTE}, {WEEKS_CTE}
SELECT {_REPOSITORY_COLUMNS}, week_start_date,
       count(*) FILTER (date_trunc('week', created_at) = week_start_date) AS opened,
       count(*) FILTER (date_trunc('week', closed_at) = week_start_date) AS closed,
       count(*) FILTER (created_at < week_start_date + 7
                        AND (closed_at IS NULL OR closed_at >= week_start_date + 7)) AS open_at_end
FROM latest, weeks
WHERE node_type = 'issues' AND created_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= created_at)
GROUP BY 1, 2, 3"""

CONTRIBUTOR_RETENTION = f"""
WITH {EVENTS_CTE}, contributions AS (
    SELECT {_REPOSITORY_COLUMNS}, actor_login, date_trunc('month', created_at)::DATE AS month,
           min(month) OVER (PARTITION BY {_REPOSITORY_COLUMNS}, actor_login) AS cohort_month
    FROM first_polls
    WHERE type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent')
      AND created_at IS NOT NULL AND NOT ends_with(actor_login, '[bot]')
), cohorts AS (
    SELECT {_REPOSITORY_COLUMNS}, cohort_month, count(DISTINCT actor_login) AS cohort_size
    FROM contributions GROUP BY ALL
)
SELECT {_REPOSITORY_COLUMNS}, cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
       count(DISTINCT actor_login) AS active_actors, cohort_size,
       active_actors / cohort_size AS retention
FROM contributions JOIN cohorts USING ({_REPOSITORY_COLUMNS}, cohort_month) GROUP BY 1, 2, 3, 4, 6"""

_OVERLAPS_CTE = f"""
{_PAGES_CTE}, stars AS (
    SELECT {{'owner': repository_owner, 'name': repository_name}} AS repository, key,
           count(*) OVER (PARTITION BY {_REPOSITORY_COLUMNS}) AS size
    FROM latest WHERE node_type = 'stargazers'
), pairs AS (
    SELECT own.repository, other.repository AS partner, count(*) AS shared,
           any_value(own.size + other.size) - shared AS either
    FROM stars own JOIN stars other ON own.key = other.key AND own.repository <> other.repository
    GROUP BY 1, 2 HAVING shared >= 2
)"""

SIMILAR_REPOSITORIES = f"""
WITH {_OVERLAPS_CTE}
SELECT repository.owner AS repository_owner, repository.name AS repository_name,
       (row_number() OVER (PARTITION BY repository ORDER BY shared / either DESC, partner))::INT
           AS position,
       partner.owner AS other_owner, partner.name AS other_name, shared AS shared_users,
       shared / either AS similarity
FROM pairs QUALIFY position <= 5"""

REPOSITORY_COMMUNITIES = f"""
WITH RECURSIVE {_OVERLAPS_CTE}, links AS MATERIALIZED (
    FROM pairs WHERE 20 * shared >= either
), reach AS (
    SELECT DISTINCT repository, repository AS reached FROM stars
    UNION
    SELECT reach.repository, partner FROM reach JOIN links ON links.repository = reached
)
SELECT repository.owner AS repository_owner, repository.name AS repository_name,
       min(reached).owner AS community_owner, min(reached).name AS community_name,
       count(*) AS community_size
FROM reach GROUP BY repository"""

LOAD_TYPED_EVENT_TABLES = f"""
WITH RECURSIVE {EVENTS_CTE}, nodes AS (
    SELECT coalesce(type, 'unknown') AS table_name, NULL::VARCHAR AS name, 0 AS depth,
           if(json_type({try_parse_json_sql("payload")}) = 'OBJECT', {try_parse_json_sql("payload")}, NULL) AS node
    FROM first_polls
    UNION ALL
    SELECT if(key IS NULL, table_name || '__' || name, table_name), if(key IS NULL, NULL, concat_ws('__', name, key)),
           depth + (key IS NOT NULL)::INT, part
    FROM (SELECT *, unnest(json_keys(node)) AS key,
                 unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]'))) AS part
          FROM nodes
          WHERE depth <= 2 AND (json_type(node) = 'OBJECT' OR json_type(node) = 'ARRAY' AND name IS NOT NULL))
), cells AS (
    SELECT table_name, coalesce(name, 'value') AS column_name, node ->> '$' AS value,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'text' WHEN json_type(node) = 'BOOLEAN' THEN 'bool'
                WHEN json_type(node) LIKE '%BIGINT' AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN json_type(node) IN ('OBJECT', 'ARRAY') THEN 'complex' ELSE 'double' END AS kind
    FROM nodes
    WHERE json_type(node) <> 'NULL'
      AND (depth > 2 OR json_type(node) <> 'OBJECT' AND (json_type(node) <> 'ARRAY' OR name IS NULL))
)
SELECT table_name, column_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind) WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'complex' END AS data_type,
       max(row_count) AS row_count, count(*) AS value_count,
       CASE data_type WHEN 'complex' THEN NULL WHEN 'double' THEN count(DISTINCT TRY_CAST(value AS DOUBLE))
                      ELSE count(DISTINCT value) END AS distinct_count
FROM cells JOIN (SELECT table_name, count(*) AS row_count FROM nodes WHERE name IS NULL GROUP BY 1) USING (table_name)
GROUP BY 1, 2"""
