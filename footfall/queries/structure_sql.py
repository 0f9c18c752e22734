"""DuckDB reference queries for ``footfall.queries.structure``, where expressible in SQL."""

from footfall.queries.inputs_sql import GRAPH_CTES

WEAK_COMPONENTS = f"""{GRAPH_CTES}, lowest(user_id, component) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT peer, min(news.component)
    FROM lowest news JOIN neighbours USING (user_id)
    JOIN recurring.lowest known ON known.user_id = peer
    WHERE news.component < known.component GROUP BY peer
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM lowest"""

TRIANGLE_COUNTS = f"""{GRAPH_CTES}, ties AS (
    SELECT * FROM neighbours WHERE user_id < peer
), corners AS (
    SELECT unnest([low.user_id, low.peer, high.peer]) AS corner
    FROM ties low JOIN ties high ON high.user_id = low.peer
    JOIN ties closing ON closing.user_id = low.user_id AND closing.peer = high.peer
), counted AS (
    SELECT user_id,
        (SELECT count(*) FROM neighbours WHERE peer = users.user_id) AS neighbours,
        (SELECT count(*) FROM corners WHERE corner = user_id) AS triangles
    FROM users
)
SELECT *, CASE WHEN neighbours < 2 THEN 0
    ELSE triangles / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM counted"""

_LABEL_PROPAGATION_CTES = "".join(f""", labels{i + 1} AS MATERIALIZED (
    SELECT peer AS user_id, community FROM voters JOIN labels{i} USING (user_id)
    GROUP BY peer, community
    QUALIFY row_number() OVER (PARTITION BY peer ORDER BY count(*) DESC, community) = 1
)""" for i in range(10))

FRIEND_COMMUNITIES = f"""{GRAPH_CTES}, friends AS (
    SELECT follower AS user_id, followee AS peer FROM links
    INTERSECT SELECT followee, follower FROM links
), labels0 AS (
    SELECT DISTINCT user_id, user_id AS community FROM friends
), voters AS MATERIALIZED (
    SELECT * FROM friends UNION ALL SELECT * FROM labels0
){_LABEL_PROPAGATION_CTES}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels10"""

TOPIC_HOPS = f"""{GRAPH_CTES},
reached(topic, user_id, hops, nearest_source) USING KEY (topic, user_id) AS (
    SELECT DISTINCT topic, user_id, 0, user_id FROM topic_accounts SEMI JOIN users USING (user_id)
    UNION ALL
    SELECT front.topic, followee, min(front.hops) + 1, min(front.nearest_source)
    FROM reached front JOIN links ON follower = front.user_id
    ANTI JOIN recurring.reached known ON known.topic = front.topic AND known.user_id = followee
    GROUP BY front.topic, followee
)
SELECT * FROM reached"""

FOLLOW_SUGGESTIONS = f"""{GRAPH_CTES}, candidates AS (
    SELECT near.follower, far.followee, count(*) AS via_count
    FROM links near JOIN links far ON far.follower = near.followee
    WHERE near.follower <> far.followee GROUP BY ALL
)
SELECT follower AS user_id,
    row_number() OVER (PARTITION BY follower ORDER BY via_count DESC, followee)::INT AS position,
    followee AS suggested_id, via_count
FROM candidates ANTI JOIN links USING (follower, followee) QUALIFY position <= 10"""

_AUDIENCE_CTES = f"""{GRAPH_CTES}, sizes AS (
    SELECT followee, count(*) AS size FROM links GROUP BY ALL
), leaders AS (
    SELECT * FROM sizes ORDER BY size DESC, followee LIMIT 100
)"""

_OVERLAP_SELECT = """
SELECT a.followee AS user_a, b.followee AS user_b, count(*) AS common_followers,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.follower = b.follower AND a.followee < b.followee
GROUP BY a.followee, b.followee, a.size, b.size"""

AUDIENCE_OVERLAP = f"""{_AUDIENCE_CTES}, members AS (
    SELECT * FROM links JOIN leaders USING (followee)
){_OVERLAP_SELECT}"""

SIMILAR_AUDIENCES = f"""{_AUDIENCE_CTES}, members AS (
    SELECT * FROM links JOIN sizes USING (followee) WHERE size >= 5
){_OVERLAP_SELECT} HAVING jaccard >= 0.5"""

LINK_FARMS = f"""
WITH RECURSIVE alike AS MATERIALIZED (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS peer
    FROM ({SIMILAR_AUDIENCES})
), chained AS (
    SELECT * FROM alike
    UNION SELECT chained.user_id, alike.peer FROM chained JOIN alike ON alike.user_id = chained.peer
)
SELECT user_id, min(peer) AS farm, count(*) AS farm_size
FROM chained GROUP BY user_id HAVING farm_size >= 3"""

TWO_STEP_REACH = f"""{_AUDIENCE_CTES}, direct AS (
    SELECT followee AS user_id, size, follower AS member FROM links JOIN leaders USING (followee)
), reached AS (
    SELECT * FROM direct
    UNION SELECT user_id, size, follower FROM direct JOIN links ON followee = member
)
SELECT user_id, size AS followers, count(*) AS reach
FROM reached WHERE member <> user_id GROUP BY ALL"""

_GREEDY_COVER_CTES = "".join(f""", pick{i + 1} AS MATERIALIZED (
    SELECT {i + 1} AS pick, followee AS user_id, count(*) AS new_followers
    FROM open{i} GROUP BY followee ORDER BY new_followers DESC, followee LIMIT 1
), open{i + 1} AS MATERIALIZED (
    SELECT * FROM open{i}
    WHERE follower NOT IN (SELECT follower FROM links JOIN pick{i + 1} ON followee = user_id)
)""" for i in range(10))

AUDIENCE_COVER = f"""{GRAPH_CTES}, open0 AS (SELECT * FROM links){_GREEDY_COVER_CTES}
SELECT *, (sum(new_followers) OVER (ORDER BY pick))::BIGINT AS covered
FROM ({" UNION ALL ".join(f"SELECT * FROM pick{pick}" for pick in range(1, 11))})"""
