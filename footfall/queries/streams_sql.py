"""DuckDB reference queries for the final results of ``footfall.queries.streams``."""

from footfall.queries.inputs_sql import (
    CHANGE_CTES,
    GRAPH_CTES,
    LOG_CTES,
    build_log_ctes,
)

STREAM_PAGEVIEW_REPORT = (
    f"{LOG_CTES} SELECT total_views, title, daily_views FROM popular"
)

STREAM_HOURLY_TRAFFIC = f"""{LOG_CTES}
SELECT view_date, view_hour, domain,
    count(*) AS line_count, sum(views)::BIGINT AS views, max(views) AS max_views
FROM records GROUP BY ALL"""

STREAM_FILE_DELIVERIES = f"""{build_log_ctes("late_pageview_lines")}
SELECT file_name, count(*) OVER (PARTITION BY file_name) AS deliveries, arrived_at,
    count(*) AS line_count, coalesce(sum(views) FILTER (is_article), 0)::BIGINT AS article_views
FROM parsed GROUP BY file_name, arrived_at
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name)"""

STREAM_TOP_FOLLOWED = f"""{GRAPH_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, followee)::INT AS position,
    followee, count(*) AS count
FROM edges GROUP BY followee QUALIFY position <= 100"""

STREAM_FOLLOWER_COUNTS = f"""{CHANGE_CTES}
SELECT followee, count(weight) AS start_followers, count(*) FILTER (holds) AS followers
FROM final_pairs GROUP BY followee"""

_ON_TIME_CHANGES_CTES = f"""{CHANGE_CTES}, timely AS (
    SELECT * FROM changes WHERE received_at <= changed_at + INTERVAL 24 HOUR
), follows AS (
    SELECT * FROM timely WHERE change_kind = 'follow'
)"""

STREAM_FOLLOW_BURSTS = f"""{_ON_TIME_CHANGES_CTES}, windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, changed_at)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM follows
)
SELECT followee, window_start, count(DISTINCT follower) AS followers, count(*) AS follows
FROM windowed GROUP BY ALL HAVING followers >= 10"""

STREAM_FOLLOW_SESSIONS = f"""{_ON_TIME_CHANGES_CTES}, marked AS (
    SELECT *, changed_at > INTERVAL 30 MINUTE + lag(changed_at) OVER (
        PARTITION BY follower ORDER BY changed_at, change_id) AS opens
    FROM timely
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY follower ORDER BY changed_at, change_id) AS session_number
    FROM marked
)
SELECT follower, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) FILTER (change_kind = 'follow') AS follows,
    count(*) FILTER (change_kind = 'unfollow') AS unfollows
FROM numbered GROUP BY follower, session_number"""

STREAM_FOLLOW_BACKS = f"""{_ON_TIME_CHANGES_CTES}
SELECT there.change_id, back.change_id AS back_change_id, there.follower, there.followee,
    there.changed_at, back.changed_at AS back_changed_at
FROM follows there JOIN follows back
    ON back.follower = there.followee AND back.followee = there.follower
WHERE there.follower <> there.followee
    AND back.changed_at > there.changed_at
    AND back.changed_at <= there.changed_at + INTERVAL 24 HOUR"""
