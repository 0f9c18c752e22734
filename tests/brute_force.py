"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Sequence

Edges = Sequence[Sequence[str]]


def users(edges: Edges) -> list[str]:
    return sorted({user for edge in edges for user in edge})


def followees(edges: Edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for follower, followee in edges:
        if follower != followee:
            adjacency[follower].add(followee)
    return adjacency


def neighbours(edges: Edges) -> dict[str, set[str]]:
    return followees([*edges, *(edge[::-1] for edge in edges)])


def shortest_paths(
    adjacency: dict[str, set[str]], source: str
) -> dict[str, tuple[int, int]]:
    """Return the distance and number of shortest paths from ``source`` to each reachable user."""
    visited, frontier, distance = {}, Counter({source: 1}), 0
    while frontier:
        visited |= {user: (distance, num_paths) for user, num_paths in frontier.items()}
        next_frontier = Counter()
        for user, num_paths in frontier.items():
            next_frontier.update(
                {peer: num_paths for peer in adjacency[user] if peer not in visited}
            )
        frontier, distance = next_frontier, distance + 1
    return visited


def pagerank(edges: Edges, iterations: int, keep_all: bool = False) -> dict[str, float]:
    all_users = users(edges)
    out_degree = Counter(follower for follower, _ in edges)
    ranks = dict.fromkeys(all_users, 1 / len(all_users))
    for _ in range(iterations):
        contributions = Counter(dict.fromkeys(all_users if keep_all else [], 0))
        for follower, followee in edges:
            if follower in ranks:
                contributions[followee] += ranks[follower] / out_degree[follower]
        dangling_mass = sum(
            rank for user, rank in ranks.items() if not out_degree[user]
        )
        base_rank = (0.15 + 0.85 * dangling_mass) / len(all_users)
        ranks = {
            user: base_rank + 0.85 * total for user, total in contributions.items()
        }
    return ranks


def strong_components(edges: Edges) -> list[tuple]:
    adjacency = followees(edges)
    reachable = {user: set(shortest_paths(adjacency, user)) for user in users(edges)}
    sccs = {
        user: {other for other in reachable[user] if user in reachable[other]}
        for user in reachable
    }
    return [
        (user, min(scc), len(scc), scc == reachable[user]) for user, scc in sccs.items()
    ]


def core_numbers(edges: Edges) -> list[tuple]:
    adjacency = neighbours(edges)
    remaining = set(users(edges))
    core = 0
    rows = []
    while remaining:
        min_degree_user = min(
            remaining, key=lambda user: len(adjacency[user] & remaining)
        )
        core = max(core, len(adjacency[min_degree_user] & remaining))
        rows.append((min_degree_user, len(adjacency[min_degree_user]), core))
        remaining.remove(min_degree_user)
    return rows


def betweenness(edges: Edges) -> dict[str, float]:
    adjacency = followees(edges)
    paths = {user: shortest_paths(adjacency, user) for user in users(edges)}
    scores = dict.fromkeys(paths, 0.0)
    for source, reachable in paths.items():
        for via, (distance_in, num_paths_in) in reachable.items():
            for target, (distance_out, num_paths_out) in paths[via].items():
                distance, num_paths = reachable[target]
                if (
                    via not in (source, target)
                    and distance_in + distance_out == distance
                ):
                    scores[via] += num_paths_in * num_paths_out / num_paths
    return scores


def modularity(edges: Edges, community: dict[str, str]) -> float:
    arcs = [(user, peer) for user, peers in neighbours(edges).items() for peer in peers]
    num_internal = sum(community[user] == community[peer] for user, peer in arcs)
    volumes = Counter(community[user] for user, _ in arcs)
    return num_internal / len(arcs) - sum(
        (volume / len(arcs)) ** 2 for volume in volumes.values()
    )
