"""DuckDB reference SQL for the exact results of ``footfall.queries.followers``."""

from footfall.queries.inputs_sql import CHANGE_CTES, GRAPH_CTES

PARSE_EDGES = f"{GRAPH_CTES} SELECT * FROM edges"

READ_EDGES = PARSE_EDGES

WRITE_PARQUET = (
    f"{GRAPH_CTES} SELECT followee, count(*) AS count FROM edges GROUP BY ALL"
)

EDGE_TABLE_LOAD = f"{GRAPH_CTES} SELECT * FROM pairs"

USER_INDEX = f"""{GRAPH_CTES}
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_number FROM users"""

VERTEX_COUNT = f"{GRAPH_CTES} SELECT count(*) AS num_vertices FROM users"

EDGE_COUNT = f"{GRAPH_CTES} SELECT count(*) AS num_edges FROM pairs"

GRAPH_SUMMARY_JOB = """
WITH fields AS (
    SELECT unnest(string_split(rtrim(line, chr(9)), chr(9))) AS field
    FROM follow_lines WHERE line = '' OR rtrim(line, chr(9)) <> ''
)
SELECT (SELECT count(DISTINCT field) FROM fields) AS num_vertices,
    (SELECT count(DISTINCT line) FROM follow_lines) AS num_edges"""

GRAPH_QUALITY_AUDIT = f"""{GRAPH_CTES}
SELECT (SELECT count(*) FROM follow_lines) AS line_count,
    (SELECT count(*) FROM follow_lines) - (SELECT count(*) FROM edges) AS malformed_lines,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT count(*) FROM pairs) AS pairs,
    (SELECT count(*) FROM pairs WHERE weight > 1) AS repeated_pairs,
    (SELECT count(*) FROM pairs WHERE follower = followee) AS self_loops,
    (SELECT count(*) FROM users) AS users,
    (SELECT count(*) FROM degrees WHERE out_degree = 0) AS dangling_users,
    (SELECT count(*) FROM degrees WHERE in_degree = 0) AS unfollowed_users"""

FOLLOWER_COUNTS = f"""{GRAPH_CTES}
SELECT followee, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS position
FROM edges GROUP BY followee"""

TOP_FOLLOWED = f"{WRITE_PARQUET} ORDER BY count DESC, followee LIMIT 100"

TOP_FOLLOWED_TEXT_JOB = TOP_FOLLOWED

TOP_FOLLOWED_PARQUET_JOB = TOP_FOLLOWED

DANGLING_USERS = (
    f"{GRAPH_CTES} SELECT user_id, in_degree FROM degrees WHERE out_degree = 0"
)

LINKS_WITH_DANGLING = f"""{GRAPH_CTES}
SELECT user_id, followee FROM users LEFT JOIN edges ON follower = user_id"""

ADJACENCY_LISTS = f"""{GRAPH_CTES}
SELECT user_id,
    coalesce(list(followee ORDER BY followee) FILTER (followee IS NOT NULL), []) AS followees,
    count(followee) AS out_degree
FROM users LEFT JOIN edges ON follower = user_id GROUP BY user_id"""

ADJACENCY_PAGES = f"""{GRAPH_CTES}, paged AS (
    SELECT *, (row_number() OVER (PARTITION BY follower ORDER BY followee) + 99) // 100 AS page
    FROM pairs
)
SELECT follower AS user_id, page, list(followee ORDER BY followee) AS followees
FROM paged GROUP BY ALL"""

USER_DEGREES = f"""{GRAPH_CTES}, counted AS (
    SELECT *,
        (SELECT count(*) FROM links WHERE followee = user_id) AS followers,
        (SELECT count(*) FROM links WHERE follower = user_id) AS followees,
        (SELECT count(*) FROM links there JOIN links back
            ON there.follower = back.followee AND there.followee = back.follower
            WHERE there.follower = user_id) AS mutuals
    FROM degrees
)
SELECT *, mutuals / nullif(followees, 0) AS reciprocity FROM counted"""

DEGREE_DISTRIBUTION = f"""{GRAPH_CTES}, histogram AS (
    SELECT 'in' AS direction, in_degree AS degree, count(*) AS users FROM degrees GROUP BY ALL
    UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY ALL
), tails AS (
    SELECT *,
        (sum(users) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS users_at_least
    FROM histogram
)
SELECT *, users_at_least / (SELECT count(*) FROM degrees) AS share_at_least FROM tails"""

MUTUAL_FOLLOWS = f"""{GRAPH_CTES}
SELECT follower AS user_a, followee AS user_b FROM links WHERE follower < followee
INTERSECT SELECT followee, follower FROM links"""

FOLLOW_CHANGES_MERGE = f"""{CHANGE_CTES}
SELECT follower, followee, changed_at AS last_changed_at FROM final_pairs WHERE holds"""

_EFFECTIVE_CHANGES_CTES = f"""{CHANGE_CTES}, steps AS (
    SELECT follower, followee, changed_at, change_id, change_kind FROM changes
    UNION ALL SELECT follower, followee, NULL, NULL, 'follow' FROM pairs
), switches AS (
    SELECT * FROM steps
    QUALIFY change_kind <> lag(change_kind, 1, 'unfollow') OVER (
        PARTITION BY follower, followee ORDER BY changed_at NULLS FIRST, change_id)
)"""

FOLLOW_HISTORY = f"""{_EFFECTIVE_CHANGES_CTES}
SELECT follower, followee, ((row_number() OVER in_order + 1) // 2)::INT AS spell,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM switches
WINDOW in_order AS (PARTITION BY follower, followee ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_kind = 'follow'"""

FOLLOWER_GROWTH_DAILY = f"""{_EFFECTIVE_CHANGES_CTES}, days AS (
    SELECT followee, changed_at::DATE AS change_date,
        count(*) FILTER (change_kind = 'follow') AS gained,
        count(*) FILTER (change_kind = 'unfollow') AS lost
    FROM switches GROUP BY ALL
)
SELECT *, (sum(gained - lost) OVER (
    PARTITION BY followee ORDER BY change_date NULLS FIRST))::BIGINT AS followers
FROM days QUALIFY change_date IS NOT NULL"""

FOLLOW_RETENTION = f"""
SELECT valid_from::DATE AS start_date,
    count(*) AS follows,
    count(*) FILTER (valid_to <= valid_from + INTERVAL 1 DAY) AS ended_in_a_day,
    count(*) FILTER (valid_to <= valid_from + INTERVAL 7 DAY) AS ended_in_a_week,
    count(valid_to) AS ended
FROM ({FOLLOW_HISTORY}) WHERE valid_from IS NOT NULL GROUP BY ALL"""

_NEW_LINKS_CTES = f"""{_EFFECTIVE_CHANGES_CTES}, ticks AS (
    SELECT *, dense_rank() OVER (ORDER BY changed_at NULLS FIRST, change_id) AS tick FROM switches
), spells AS MATERIALIZED (
    SELECT *,
        coalesce(lead(tick) OVER (PARTITION BY follower, followee ORDER BY tick), 1e18) AS until
    FROM ticks WHERE follower <> followee QUALIFY change_kind = 'follow'
)
SELECT change_id, follower, followee, changed_at,
    (SELECT count(*) FROM spells one JOIN spells two ON one.followee = two.follower
        WHERE one.follower = added.follower AND two.followee = added.followee
            AND greatest(one.tick, two.tick) < added.tick
            AND least(one.until, two.until) > added.tick) AS via_count,
    EXISTS (SELECT 1 FROM spells back
        WHERE back.follower = added.followee AND back.followee = added.follower
            AND back.tick < added.tick AND back.until > added.tick) AS is_back
FROM spells added WHERE change_id IS NOT NULL"""

FOLLOW_ORIGINS = f"""
SELECT * EXCLUDE is_back,
    CASE WHEN is_back THEN 'follow_back' WHEN via_count > 0 THEN 'two_step' ELSE 'stranger' END
        AS origin
FROM ({_NEW_LINKS_CTES})"""

SPAM_PURGE_JOB = f"""{GRAPH_CTES}, spam AS (
    SELECT user_id FROM account_labels WHERE is_spam
), counts AS (
    SELECT followee, count(*) AS old_count,
        count(*) FILTER (follower NOT IN (FROM spam)) AS new_count,
        rank() OVER (ORDER BY count(*) DESC) AS old_position
    FROM edges GROUP BY followee
)
SELECT *, rank() OVER (ORDER BY new_count DESC) AS new_position
FROM counts WHERE followee NOT IN (FROM spam)"""
