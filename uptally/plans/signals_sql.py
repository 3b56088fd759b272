"""SQL statements for the news and search-interest queries that have an exact result."""

from uptally.plans.common_sql import EVENTS_CTE, DOWNLOADS_CTE, WEEKS_CTE

_HITS_CTE = """
hits AS (
    SELECT * REPLACE (timezone('UTC', created_at) AS created_at,
                      timezone('UTC', fetched_at) AS fetched_at)
    FROM story_hits
), top_hits AS (
    FROM (SELECT DISTINCT * FROM hits WHERE num_comments >= 1)
    QUALIFY row_number() OVER (PARTITION BY tool_name, fetched_at ORDER BY hit_rank) <= 5
)"""

_COMMENTS_CTE = """
comments AS (
    SELECT *, list_transform(regexp_extract_all(comment_text, '[A-Za-z]+'), lambda w: lower(w)) AS words,
           len(list_filter(words, lambda w: w IN ('good', 'great', 'fast', 'solid', 'reliable')))::INT
               AS positive_words,
           len(list_filter(words, lambda w: w IN ('bad', 'slow', 'broken', 'buggy', 'awful')))::INT
               AS negative_words,
           (positive_words - negative_words) / greatest(positive_words + negative_words, 1) AS sentiment
    FROM comment_hits QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
)"""

_READINGS_CTE = """
readings AS (
    SELECT comparison_id, pulled_at, date, keywords[k] AS tool,
           [score_1, score_2, score_3, score_4, score_5][k] AS popularity
    FROM (SELECT DISTINCT * FROM interest_pulls), range(1, 6) slots(k) WHERE tool IS NOT NULL
)"""

LOAD_NEWS_STORIES = f"""
WITH {_HITS_CTE} SELECT tool_name, fetched_at, hit_rank, story_id, title, url, num_comments FROM top_hits"""

LOAD_STORY_COMMENTS = f"""
WITH {_HITS_CTE}, {_COMMENTS_CTE}
SELECT tool_name, top_hits.fetched_at AS searched_at, hit_rank, comment_id, story_id,
       coalesce(story_title, title) AS story_title, coalesce(story_url, url) AS story_url,
       comment_text, sentiment
FROM top_hits JOIN comments USING (story_id) WHERE page_no >= 0 AND 20 * page_no < num_comments"""

REPLACE_BY_MERGE_KEY = f"""
WITH {_HITS_CTE}
SELECT tool_name, fetched_at, hit_rank, story_id, title, points FROM hits
QUALIFY rank() OVER (PARTITION BY tool_name ORDER BY date_trunc('month', fetched_at) DESC) = 1"""

COMMENT_PAGE_REQUESTS = """
SELECT story_id, page::INT AS page_no,
       'https://news.example/api/v1/search?tags=comment,story_' || story_id || '&page=' || page AS url
FROM (SELECT story_id, unnest(range((max(num_comments) + 19) // 20)) AS page
      FROM story_hits GROUP BY story_id)"""

COMMENT_THREAD_DEPTH = f"""
WITH RECURSIVE {_COMMENTS_CTE}, tree AS (
    SELECT comment_id, comment_id AS root_comment_id, 0 AS depth, parent_id = story_id AS on_story
    FROM comments WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM comments)
    UNION ALL
    SELECT comments.comment_id, root_comment_id, depth + 1, on_story
    FROM tree JOIN comments ON parent_id = tree.comment_id
)
SELECT comment_id, root_comment_id, depth, coalesce(on_story, false) AS attached
FROM comments LEFT JOIN tree USING (comment_id)"""

SCORE_COMMENT_TEXT = f"""
WITH {_COMMENTS_CTE} SELECT comment_id, story_id, positive_words, negative_words, sentiment FROM comments"""

KEYWORD_SENTIMENT = f"""
WITH {_COMMENTS_CTE}
SELECT tool_name, date_trunc('week', timezone('UTC', created_at))::DATE AS week_start_date,
       count(*) AS comments, count(*) FILTER (sentiment > 0) AS positive,
       count(*) FILTER (sentiment < 0) AS negative, avg(sentiment) AS mean_sentiment
FROM comments JOIN (SELECT DISTINCT tool_name, story_id FROM story_hits) USING (story_id)
WHERE created_at IS NOT NULL GROUP BY 1, 2"""

LOAD_SEARCH_INTEREST = f"""
WITH RECURSIVE {_READINGS_CTE}, runs AS (
    SELECT comparison_id, pulled_at, timezone('UTC', pulled_at)::DATE AS today, list(date) AS dates,
           row_number() OVER (PARTITION BY comparison_id ORDER BY pulled_at) AS run
    FROM interest_pulls GROUP BY 1, 2
), cursors AS (
    SELECT comparison_id, run, DATE '2021-01-01' AS start FROM runs WHERE run = 1
    UNION ALL
    SELECT comparison_id, run + 1, coalesce(list_max(list_filter(
        dates, lambda d: start <> today AND d BETWEEN start AND today)), start)
    FROM cursors JOIN runs USING (comparison_id, run)
)
SELECT DISTINCT comparison_id, date, tool, popularity
FROM runs JOIN cursors USING (comparison_id, run) JOIN readings USING (comparison_id, pulled_at)
WHERE start <> today AND date BETWEEN start AND today"""

ADOPTION_SCORECARD = f"""
WITH {DOWNLOADS_CTE}, {EVENTS_CTE}, {_HITS_CTE}, {_READINGS_CTE}, {WEEKS_CTE}, activity AS (
    SELECT package, type, date_trunc('week', created_at) AS week
    FROM first_polls JOIN tracked_packages USING (repository_owner, repository_name)
)
SELECT package, w AS week_start_date,
       (SELECT count(*) FROM log WHERE project = t.package AND log.week_start_date = w) AS downloads,
       (SELECT count(*) FROM activity
        WHERE package = t.package AND week = w AND type = 'WatchEvent') AS stars,
       (SELECT count(*) FROM activity
        WHERE package = t.package AND week = w AND type = 'ForkEvent') AS forks,
       (SELECT count(DISTINCT story_id) FROM hits
        WHERE tool_name = keyword AND date_trunc('week', created_at) = w) AS stories,
       (SELECT avg(popularity) FROM readings
        WHERE tool = keyword AND date_trunc('week', date) = w) AS interest
FROM tracked_packages t, weeks mondays(w)"""

NEWS_DOWNLOAD_LIFT = f"""
WITH {DOWNLOADS_CTE}, {_HITS_CTE}, stories AS (
    SELECT package, story_id, min(created_at) AS posted_at
    FROM hits JOIN tracked_packages ON tool_name = keyword WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT package, story_id, posted_at,
       count(*) FILTER (timestamp >= posted_at - INTERVAL 168 HOUR AND timestamp < posted_at)
           AS downloads_before,
       count(*) FILTER (timestamp >= posted_at AND timestamp < posted_at + INTERVAL 168 HOUR)
           AS downloads_after,
       downloads_after / nullif(downloads_before, 0) AS lift
FROM stories LEFT JOIN log ON project = package GROUP BY 1, 2, 3"""

INTEREST_DOWNLOAD_CORRELATION = f"""
WITH {DOWNLOADS_CTE}, {_READINGS_CTE}, interest AS (
    SELECT tool, date, max(popularity) AS score FROM readings
    WHERE date BETWEEN '2024-10-01' AND '2025-02-06' AND popularity IS NOT NULL GROUP BY ALL
)
SELECT package, lag::INT AS lag_days, count(score) AS pairs,
       CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT coalesce(downloads, 0)) > 1
            THEN corr(score, coalesce(downloads, 0)) END AS correlation
FROM tracked_packages CROSS JOIN range(8) lags(lag)
LEFT JOIN interest ON tool = keyword
LEFT JOIN days ON project = package AND download_date = date + lag::INT
WHERE keyword IS NOT NULL GROUP BY 1, 2"""

STITCH_SEARCH_INTEREST = """
WITH cells AS (
    SELECT comparison_id, timezone('UTC', pulled_at) AS pulled, date, keywords[k] AS tool,
           max([score_1, score_2, score_3, score_4, score_5][k]) AS score,
           dense_rank() OVER (PARTITION BY comparison_id ORDER BY pulled) AS pull
    FROM interest_pulls, range(1, 6) slots(k) WHERE tool IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING score IS NOT NULL
), ratios AS (
    SELECT own.comparison_id, own.pull, sum(own.score) FILTER (other.score IS NOT NULL) AS shared,
           CASE WHEN shared > 0 AND sum(other.score) > 0 THEN sum(other.score) / shared END AS ratio
    FROM cells own LEFT JOIN cells other ON own.comparison_id = other.comparison_id AND own.tool = other.tool
                                        AND own.date = other.date AND own.pull = other.pull + 1
    GROUP BY 1, 2
), segments AS (
    SELECT *, (count(*) FILTER (ratio IS NULL) OVER (PARTITION BY comparison_id ORDER BY pull))::INT AS segment
    FROM ratios
), latest AS (
    SELECT *, score * factor AS value
    FROM cells JOIN (SELECT *, product(coalesce(ratio, 1)) OVER (PARTITION BY comparison_id, segment ORDER BY pull)
                               AS factor FROM segments) USING (comparison_id, pull)
    QUALIFY pull = max(pull) OVER (PARTITION BY comparison_id, tool, date)
)
SELECT comparison_id, tool, date, pulled AS pulled_at, segment,
       if(max(value) OVER whole > 0, 100 * value / max(value) OVER whole, 0) AS popularity
FROM latest WINDOW whole AS (PARTITION BY comparison_id, segment)"""
