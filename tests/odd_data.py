"""Generate a small dataset of edge cases. All rows are synthetic test data."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from footfall.sources import tables
from tests.support import make_df

_MISTYPED_YEAR_LOG_NAME = "pageviews-02180308-000000"

EDGE_CASE_IDS = [
    "",
    "na",
    "007",
    "7",
    '"7',
    "a b",
    "É",
    "é",
    "\U0001f989",
    "～",
    "x" * 300,
]

# Synthetic log lines, deliberately corrupted for the tests.
EDGE_CASE_LOG_LINES = [
    None,
    "",
    " \t ",
    "%20",
    "en",
    " en Indented 500000 0",
    " Nameless 7 0",
    "en\tTabbed\x0b200000\x0c0  ",
    "en Two%20Words 200000 0",
    "en Gap%20 200000 0",
    "%65n Escaped%5Fdomain 200000 0",
    "en No break 200000 0",
    "en Line break.png  200000 0",
    "en C++ 60000 0",
    "en.m C%2B%2B +60000 junk",
    "en 100% 200000 0",
    "en A%2541 200000 0",
    "en Cut%E3%82 200000 0",
    "en Stray%FF%80 200000 0",
    'en "Quoted\\N 5000000000 0',
    "en Exactly 100000 0",
    "en EXACTLY 100000 0",
    "en Negative -9 0",
    "en Zero 0 0",
    "en Fraction 1.5 0",
    "en Huge 9223372036854775808 0",
    "en Control %0112 0",
    "en Wide １２ 0",
    "en TALK%3aPage 200000 0",
    "en TalK:Kelvin 200000 0",
    "en Media_talk:Kept 200000 0",
    "en Photo.JPG 200000 0",
    "en A_%28Disambiguation%29 200000 0",
    "en Main_Page 200000 0",
    "en %2D 200000 0",
    "en lower 200000 0",
    "en %C3%A9clair 200000 0",
    "en Éclair 100 0",
    "EN Shouted 200000 0",
    "de Nutzer:Jemand 200000 0",
    "de.m Bild.PNG 200000 0",
    "de.m.d Wort 200000 0",
    "de Artikel 60000 0",
    "de.m Artikel 60000 0",
    "m Bare 1 0",
]


def _log_name(day: int, hour: int) -> str:
    return f"pageviews-{date(2018, 3, 8) + timedelta(days=day):%Y%m%d}-{hour:02d}0000"


def _generate_pageview_lines(rng: random.Random) -> list[tuple]:
    rows = [(_log_name(3, 2) + ".gz", line) for line in EDGE_CASE_LOG_LINES]
    for file_name in (
        "notes é.txt",
        "pageviews-20180230-000000",
        "pageviews-20180310-240000",
    ):
        rows.append((file_name, "en Misfiled 200000 0"))
    rows.append((_MISTYPED_YEAR_LOG_NAME, "en Ancient 1 0"))
    for day in range(-1, 31):
        file_name = _log_name(day, day % 3)
        rows += [(file_name, "en Hot 700 0")] * 6
        rows += [
            (file_name, f"en.m Up{n} {(day + 2) * 300 + rng.randrange(900)} 0")
            for n in (1, 2)
        ]
        rows.append((file_name, f"en Noisy {rng.choice([10, 500, 40000])} 0"))
    rows += [(_log_name(9, 9), f"en Crawled_{n} 1 0") for n in range(120)]
    return [
        *rows,
        (_log_name(30, 5), "en Newcomer 200000 0"),
        (_log_name(0, 5), "en Old 200000 0"),
    ]


def _generate_late_lines() -> list[tuple]:
    first_arrival = datetime(2018, 4, 8)
    second_arrival = datetime(2018, 4, 9)
    return [
        (_log_name(0, 5), "en Old 900000 0", first_arrival),
        (_log_name(0, 5), None, second_arrival),
        (_log_name(4, 1), "en Hot 1 0", first_arrival),
        (_log_name(4, 1), "en Hot 1 0", first_arrival),
        (_log_name(5, 23), "en Exactly 1 0", second_arrival),
        (_MISTYPED_YEAR_LOG_NAME, "en Ancient 2 0", first_arrival),
        ("notes.txt", "en Misfiled 200000 0", first_arrival),
    ]


_FILTER_RULE_ROWS = [
    ("de/größer", "domain", "de"),
    ("de/größer", "domain", "de.m"),
    ("de/größer", "domain", "de.m"),
    ("de/größer", "prefix", "NUTZER:"),
    ("de/größer", "suffix", ".png"),
    ("de/größer", "suffix", None),
    ("007", "domain", "en"),
    ("007", "prefix", "c+"),
    ("007", "page", "Hot"),
    ("007", "Page", "Noisy"),
    ("", "domain", "de.m.d"),
    ("no domain", "page", "Hot"),
]


def generate_edge_case_graph(rng: random.Random) -> list[tuple[str, str]]:
    """Generate a random graph with a two-way hub, a follower farm, a chain and isolated components."""
    users = [str(n) for n in range(40)] + EDGE_CASE_IDS
    edges = [(rng.choice(users), rng.choice(users)) for _ in range(120)]
    edges += [(b, a) for a, b in edges[:40]]
    edges += [(user, "star") for user in users] + [
        ("star", user) for user in users[::2]
    ]
    edges += [("3", "star")] * 100
    edges += [(f"bot{n}", f"buyer{m}") for n in range(6) for m in range(3)]
    edges += [(f"chain{n}", f"chain{n + 1}") for n in range(4)]
    return [
        *edges,
        ("alone", "alone"),
        ("ping", "pong"),
        ("pong", "ping"),
        ("5", "sink"),
    ]


def generate_planted_communities(
    rng: random.Random, circles: int, size: int
) -> list[tuple[str, str]]:
    """Generate edges for ``circles`` communities of ``size`` users with IDs ``<community>-<n>``.

    Each user follows five members of their own community. Every third user also follows a
    random user from any community.
    """
    groups = [
        [f"{community_id}-{n}" for n in range(size)] for community_id in range(circles)
    ]
    edges = [
        (user, peer)
        for group in groups
        for user in group
        for peer in rng.sample(group, 5)
    ]
    noise_edges = [
        (user, rng.choice(rng.choice(groups)))
        for group in groups
        for user in group[::3]
    ]
    return edges + noise_edges


def _generate_follow_changes(
    rng: random.Random, edges: list[tuple[str, str]]
) -> list[tuple]:
    rows = []
    for change_id in range(300):
        # Daylight saving time starts on this night in some time zones.
        changed_at = datetime(2018, 3, 11, 1) + timedelta(minutes=15 * rng.randrange(8))
        changed_at += timedelta(hours=rng.choice([-24, 0, 0, 0, 24, 96]))
        received_at = changed_at + timedelta(
            hours=rng.choice([0, 0, 0, 1, 24, 25, -200])
        )
        pair = rng.choice(
            [("3", "star"), rng.choice(edges), (f"new{change_id % 40}", "7")]
        )
        kind = rng.choice(["follow", "follow", "unfollow"])
        rows.append(
            (
                change_id - 5,
                changed_at,
                received_at,
                kind,
                *pair[:: rng.choice([1, 1, 1, -1])],
            )
        )
    noon = datetime(2018, 3, 12, 12)
    invalid_rows = [
        (1001, None, noon, "follow", "1", "2"),
        (1002, noon, noon, "FOLLOW", "1", "2"),
        (1003, noon, noon, None, "1", "2"),
        (1004, noon, noon, "follow", None, "2"),
        (1005, noon, noon, "unfollow", "1", None),
    ]
    return rows + rows[:30] + invalid_rows


def write_edge_case_data(spark: SparkSession, folder: str) -> None:
    """Write edge-case data for all standard tables to ``folder`` as Parquet."""
    rng = random.Random(1)
    edges = generate_edge_case_graph(rng)
    malformed_lines = [
        None,
        "",
        "\t",
        "\t\t",
        "lonely",
        "1\t",
        "1 2",
        "1\t2\textra",
        "1\t\t2",
        "8\t9\t",
    ]
    topic_rows = [
        ("a", "1"),
        ("a", "1"),
        ("a", "chain0"),
        ("b", "sink"),
        ("b", None),
        ("c", "nobody"),
    ]
    rows_by_table = {
        tables.PAGEVIEW_LINES: _generate_pageview_lines(rng),
        tables.LATE_PAGEVIEW_LINES: _generate_late_lines(),
        tables.FILTER_RULES: _FILTER_RULE_ROWS,
        tables.FOLLOW_LINES: [
            (line,) for line in [*map("\t".join, edges), *malformed_lines]
        ],
        tables.FOLLOW_CHANGES: _generate_follow_changes(rng, edges),
        tables.ACCOUNT_LABELS: [("bot0", True, datetime(2018, 3, 9))],
        tables.TOPIC_ACCOUNTS: topic_rows,
    }
    for table, rows in rows_by_table.items():
        make_df(spark, table.schema, rows).coalesce(2).write.parquet(
            f"{folder}/{table.name}.parquet"
        )
