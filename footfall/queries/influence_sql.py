"""DuckDB reference SQL for the exact results of ``footfall.queries.influence``, loops unrolled."""

from footfall.queries.inputs_sql import CHANGE_CTES, GRAPH_CTES


def _build_iteration_ctes(
    prefix: str, iterations: int, keep_all: bool, pairs: str, degrees: str
) -> str:
    """Build PageRank CTEs ``<prefix>1`` to ``<prefix><iterations>`` from ranks in ``<prefix>0``."""
    return "".join(f""", {prefix}{i + 1} AS MATERIALIZED (
    SELECT user_id, out_degree,
        0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
            SELECT coalesce(sum(rank), 0) FROM {prefix}{i} WHERE out_degree = 0
        )) / (SELECT count(*) FROM {degrees}) AS rank
    FROM {degrees} {"LEFT" if keep_all else "INNER"} JOIN (
        SELECT followee AS user_id, sum(rank * weight / out_degree) AS received
        FROM {pairs} JOIN {prefix}{i} ON user_id = follower GROUP BY followee
    ) USING (user_id)
)""" for i in range(iterations))


_INITIAL_RANKS_CTE = """, ranks0 AS MATERIALIZED (
    SELECT user_id, out_degree, 1 / count(*) OVER () AS rank FROM degrees
)"""
_RANKS_CTES = (
    GRAPH_CTES
    + _INITIAL_RANKS_CTE
    + _build_iteration_ctes("ranks", 10, False, "pairs", "ranks0")
)
_ALL_VERTEX_RANKS_CTES = _INITIAL_RANKS_CTE + _build_iteration_ctes(
    "ranks", 10, True, "pairs", "ranks0"
)

INITIAL_RANKS = f"{GRAPH_CTES}{_INITIAL_RANKS_CTE} SELECT * FROM ranks0"

JOIN_RANKS = f"""{GRAPH_CTES}{_INITIAL_RANKS_CTE}
SELECT user_id, followee, weight, out_degree, rank FROM pairs JOIN ranks0 ON user_id = follower"""

DANGLING_MASS = f"""{GRAPH_CTES}{_INITIAL_RANKS_CTE}
SELECT coalesce(sum(rank), 0) AS dangling_mass FROM ranks0 WHERE out_degree = 0"""

PAGERANK_STEP = f"{_RANKS_CTES} SELECT user_id, rank FROM ranks1"

PAGERANK = f"{_RANKS_CTES} SELECT user_id, rank FROM ranks10"

PAGERANK_JOB = PAGERANK

PAGERANK_RESUME = PAGERANK

PAGERANK_ALL_VERTICES = (
    f"{GRAPH_CTES}{_ALL_VERTEX_RANKS_CTES} SELECT user_id, rank FROM ranks10"
)

PAGERANK_ROUND_TRACE = _RANKS_CTES + " UNION ALL ".join(f"""
SELECT {i} AS round_number,
    count(later.rank) AS ranked_users,
    coalesce(sum(later.rank), 0) AS total_rank,
    coalesce(sum(later.rank) FILTER (later.out_degree = 0), 0) AS dangling_mass,
    CASE WHEN {i} > 0 THEN
        coalesce(sum(abs(coalesce(later.rank, 0) - coalesce(earlier.rank, 0))), 0)
    END AS rank_change
FROM ranks{i} later FULL JOIN ranks{max(i - 1, 0)} earlier USING (user_id)
HAVING EXISTS (SELECT 1 FROM edges)""" for i in range(11))

PAGERANK_DROPOUTS = f"""{_RANKS_CTES}
SELECT user_id, count(*)::INT AS lost_in
FROM ({" UNION ALL ".join(f"SELECT user_id FROM ranks{i}" for i in range(11))})
GROUP BY user_id HAVING lost_in <= 10"""

RANK_CONTRIBUTIONS = f"""{_RANKS_CTES}
SELECT follower, followee, rank * weight / out_degree AS contribution,
    contribution / sum(contribution) OVER (PARTITION BY followee) AS share
FROM pairs JOIN ranks9 ON user_id = follower"""

RANK_VS_FOLLOWERS = f"""{_RANKS_CTES}, standings AS (
    SELECT user_id, in_degree AS follower_count,
        rank() OVER (ORDER BY in_degree DESC) AS follower_position
    FROM degrees
)
SELECT user_id, rank, follower_count, follower_position
FROM ranks10 JOIN standings USING (user_id) ORDER BY rank DESC, user_id LIMIT 100"""

PAGERANK_REFRESH = f"""{CHANGE_CTES}{_ALL_VERTEX_RANKS_CTES}, new_pairs AS MATERIALIZED (
    SELECT follower, followee, coalesce(weight, 1) AS weight FROM final_pairs WHERE holds
), new_users AS (
    SELECT follower AS user_id FROM new_pairs UNION SELECT followee FROM new_pairs
), guesses AS (
    SELECT user_id, coalesce(rank, 1 / count(*) OVER ()) AS guess
    FROM new_users LEFT JOIN ranks10 USING (user_id)
), fresh0 AS MATERIALIZED (
    SELECT user_id,
        (SELECT coalesce(sum(weight), 0) FROM new_pairs WHERE follower = user_id) AS out_degree,
        guess / sum(guess) OVER () AS rank
    FROM guesses
){_build_iteration_ctes("fresh", 5, True, "new_pairs", "fresh0")}
SELECT user_id, ranks10.rank AS old_rank, fresh5.rank
FROM fresh5 LEFT JOIN ranks10 USING (user_id)"""

_TOPIC_ITERATION_CTES = "".join(f""", topics{i + 1} AS MATERIALIZED (
    SELECT topic, user_id, out_degree,
        0.15 * rank + 0.85 * (coalesce(received, 0) + coalesce(mass, 0) * rank) AS rank
    FROM topics0 LEFT JOIN (
        SELECT topic, followee AS user_id, sum(rank * weight / out_degree) AS received
        FROM pairs JOIN topics{i} ON user_id = follower GROUP BY topic, followee
    ) USING (topic, user_id) LEFT JOIN (
        SELECT topic, sum(rank) AS mass FROM topics{i} WHERE out_degree = 0 GROUP BY topic
    ) USING (topic)
)""" for i in range(10))

TOPIC_PAGERANK = f"""{GRAPH_CTES}, sources AS (
    SELECT topic, user_id, 1 / count(*) OVER (PARTITION BY topic) AS rank
    FROM (SELECT DISTINCT * FROM topic_accounts) SEMI JOIN users USING (user_id)
), topics0 AS MATERIALIZED (
    SELECT topic, user_id, out_degree, coalesce(rank, 0) AS rank
    FROM (SELECT *, unnest((SELECT list(DISTINCT topic) FROM sources)) AS topic FROM degrees)
    LEFT JOIN sources USING (topic, user_id)
){_TOPIC_ITERATION_CTES}
SELECT topic, user_id, rank FROM topics10 WHERE rank > 0"""

_HITS_ITERATION_CTES = "".join(f""", authorities{i + 1} AS MATERIALIZED (
    SELECT followee AS user_id, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM links JOIN hubs{i} ON user_id = follower GROUP BY followee
), hubs{i + 1} AS MATERIALIZED (
    SELECT follower AS user_id, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM links JOIN authorities{i + 1} ON user_id = followee GROUP BY follower
)""" for i in range(10))

HUBS_AND_AUTHORITIES = f"""{GRAPH_CTES}, hubs0 AS (
    SELECT user_id, 1::DOUBLE AS hub FROM users
){_HITS_ITERATION_CTES}
SELECT user_id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM users LEFT JOIN hubs10 USING (user_id) LEFT JOIN authorities10 USING (user_id)"""
