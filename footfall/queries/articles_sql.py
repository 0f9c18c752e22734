"""DuckDB reference SQL for the exact results of ``footfall.queries.articles``."""

from footfall.queries.inputs_sql import LOG_CTES

TOTAL_VIEWS = f"{LOG_CTES} SELECT title, total_views FROM series"

DAILY_SERIES = f"{LOG_CTES} SELECT * FROM series"

FILTER_POPULAR = f"{LOG_CTES} SELECT * FROM popular"

ROLLING_VIEWS = f"""{LOG_CTES}
SELECT title, view_date, views,
    views - lag(views) OVER by_date AS day_change,
    CASE WHEN day_index >= 6 THEN avg(views) OVER (by_date ROWS 6 PRECEDING) END AS week_mean,
    (sum(views) OVER by_date)::BIGINT AS running_views
FROM days SEMI JOIN popular USING (title)
WINDOW by_date AS (PARTITION BY title ORDER BY view_date)"""

PAGEVIEW_SPIKES = f"""{LOG_CTES}
SELECT title, view_date, views, quantile_disc(views, 0.5) OVER (
    PARTITION BY title ORDER BY view_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
FROM days
QUALIFY day_index >= 7 AND views >= 1000 AND views > 5 * baseline::HUGEINT"""

ARTICLE_SERIES_STATS = f"""{LOG_CTES}, moves AS (
    SELECT *, sign(views - lag(views) OVER (PARTITION BY title ORDER BY day_index)) AS move
    FROM days
), runs AS (
    SELECT *, day_index - row_number() OVER (PARTITION BY title, move ORDER BY day_index) AS run
    FROM moves
), lengths AS (
    SELECT *, count(*) OVER (PARTITION BY title, move, run) AS run_length FROM runs
)
SELECT title,
    sum(views)::BIGINT AS total_views,
    count(*) FILTER (views > 0)::INT AS active_days,
    first(view_date ORDER BY views DESC, view_date) AS peak_date,
    max(views) AS peak_views,
    median(views) AS median_views,
    coalesce(max(run_length) FILTER (move = 1), 0)::INT AS longest_rise,
    coalesce(max(run_length) FILTER (move = -1), 0)::INT AS longest_fall
FROM lengths GROUP BY title"""

DAILY_TOP_ARTICLES = f"""{LOG_CTES}, charts AS (
    SELECT view_date,
        row_number() OVER (PARTITION BY view_date ORDER BY views DESC, title)::INT AS position,
        title, views
    FROM daily QUALIFY position <= 100
)
SELECT today.*, yesterday.position AS previous_position
FROM charts today LEFT JOIN charts yesterday
    ON yesterday.title = today.title AND yesterday.view_date = today.view_date - 1"""

TRENDING_ARTICLES = f"""{LOG_CTES}, weeks AS (
    SELECT title,
        list_sum(daily_views[17:23])::BIGINT AS earlier_views,
        list_sum(daily_views[24:30])::BIGINT AS recent_views,
        recent_views - earlier_views AS gain
    FROM series
)
SELECT row_number() OVER (ORDER BY gain DESC, title)::INT AS position, *,
    CASE WHEN earlier_views > 0 THEN gain / earlier_views END AS growth
FROM weeks WHERE gain > 0 QUALIFY position <= 100"""

TRAFFIC_CONCENTRATION = f"""{LOG_CTES}, ranked AS (
    SELECT total_views,
        row_number() OVER best_first AS titles,
        (sum(total_views) OVER best_first)::BIGINT AS views,
        sum(total_views) OVER () AS all_views
    FROM series WINDOW best_first AS (ORDER BY total_views DESC, title)
), marks AS (
    SELECT range::INT AS top_percent, ((SELECT count(*) FROM series) * range + 99) // 100 AS titles
    FROM range(1, 101)
)
SELECT top_percent, titles, views, total_views AS lowest_total,
    CASE WHEN all_views > 0 THEN views / all_views END AS view_share
FROM marks JOIN ranked USING (titles)"""

TITLE_CASE_VARIANTS = f"""{LOG_CTES}
SELECT title, total_views,
    first_value(title) OVER (spellings ORDER BY total_views DESC, title) AS main_title,
    count(*) OVER spellings AS variants,
    (sum(total_views) OVER spellings)::BIGINT AS group_views
FROM series WINDOW spellings AS (PARTITION BY lower(title))
QUALIFY variants > 1"""

MOBILE_SHARE = f"""{LOG_CTES}
SELECT title,
    coalesce(sum(views) FILTER (domain = 'en'), 0)::BIGINT AS desktop_views,
    coalesce(sum(views) FILTER (domain = 'en.m'), 0)::BIGINT AS mobile_views,
    CASE WHEN sum(views) > 0 THEN mobile_views / sum(views) END AS mobile_share
FROM clean GROUP BY title"""

DOMAIN_TRAFFIC_ROLLUP = f"""{LOG_CTES}, sites AS (
    SELECT *, string_split(domain, '.') AS pieces, pieces[1] AS language,
        CASE WHEN list_contains(pieces[2:], 'm') THEN 'mobile' ELSE 'desktop' END AS access
    FROM records WHERE day_index BETWEEN 0 AND 29
)
SELECT (3 - bit_count(grouping(language, access, view_date)))::INT AS level,
    language, access, view_date,
    count(*) AS line_count, sum(views)::BIGINT AS views, count(DISTINCT title) AS titles
FROM sites GROUP BY ROLLUP (language, access, view_date) HAVING count(*) > 0"""

HOURLY_TRAFFIC_PROFILE = f"""{LOG_CTES}, logged AS (
    SELECT isodow(view_date)::INT AS weekday, view_hour,
        count(DISTINCT view_date)::INT AS logged_hours
    FROM clean GROUP BY ALL
), sums AS (
    SELECT domain, isodow(view_date)::INT AS weekday, view_hour, sum(views)::BIGINT AS views
    FROM clean GROUP BY ALL
)
SELECT *, views / logged_hours AS mean_views FROM sums JOIN logged USING (weekday, view_hour)"""

CO_TRENDING_ARTICLES = f"""{LOG_CTES}, varying AS (
    SELECT * FROM days
    WHERE title IN (SELECT title FROM popular WHERE list_min(daily_views) < list_max(daily_views))
)
SELECT leader.title, other.title AS other_title, corr(leader.views, other.views) AS correlation
FROM varying leader JOIN varying other USING (day_index)
WHERE leader.title <> other.title
    AND leader.title IN (SELECT title FROM popular ORDER BY total_views DESC, title LIMIT 100)
GROUP BY ALL HAVING correlation >= 0.8"""

# DuckDB's levenshtein counts bytes, so re-encode each title pair with one byte per character first.
REDIRECT_CANDIDATES = f"""{LOG_CTES}, spelt AS (
    SELECT title, total_views, string_split(title, '') AS letters FROM series
), compared AS (
    SELECT own.title, target.title AS target_title, own.total_views,
        target.total_views AS target_views, list_distinct(target.letters) AS alphabet,
        levenshtein(
            array_to_string(
                [chr(1 + coalesce(list_position(alphabet, c), 0)) FOR c IN own.letters], ''),
            array_to_string([chr(1 + list_position(alphabet, c)) FOR c IN target.letters], '')
        )::INT AS distance
    FROM spelt own JOIN spelt target ON abs(len(own.letters) - len(target.letters)) <= 2
    WHERE own.total_views <= 100000 AND target.total_views > 100000
)
SELECT title, target_title, distance, total_views, target_views FROM compared WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY title ORDER BY distance, target_views DESC, target_title) = 1"""
