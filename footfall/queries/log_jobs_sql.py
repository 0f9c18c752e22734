"""DuckDB reference queries that exactly reproduce ``footfall.queries.log_jobs``."""

from footfall.queries.inputs_sql import LOG_CTES, build_log_ctes

PAGEVIEW_REPORT_JOB = f"{LOG_CTES} SELECT total_views, title, daily_views FROM popular"

WRITE_TSV = f"{LOG_CTES} SELECT * FROM series"


def _daily_views_sql(first_day: int) -> str:
    days = range(first_day, first_day + 30)
    sum_exprs = (f"coalesce(sum(views) FILTER (day_index = {day}), 0)" for day in days)
    return f"[{', '.join(sum_exprs)}]::BIGINT[]"


REPORT_BY_RULE_SET = f"""{LOG_CTES}, covered AS (
    SELECT rule_set, title, day_index, views
    FROM records JOIN (SELECT DISTINCT * FROM filter_rules)
        ON rule_kind = 'domain' AND rule_text = domain
    WHERE day_index BETWEEN 0 AND 29 AND NOT first_letter
)
SELECT rule_set, title, sum(views)::BIGINT AS total_views, {_daily_views_sql(0)} AS daily_views
FROM covered
WHERE NOT EXISTS (
    SELECT 1 FROM filter_rules rule WHERE rule.rule_set = covered.rule_set AND (
        (rule_kind = 'prefix' AND starts_with(lower(title), lower(rule_text)))
        OR (rule_kind = 'suffix' AND ends_with(lower(title), lower(rule_text)))
        OR (rule_kind = 'page' AND title = rule_text)))
GROUP BY rule_set, title HAVING total_views > 100000"""

PAGEVIEW_REPORT_ROLL_FORWARD = f"""{LOG_CTES}
SELECT title, sum(views)::BIGINT AS total_views, {_daily_views_sql(1)} AS daily_views,
    title NOT IN (SELECT title FROM popular) AS newly_popular
FROM articles WHERE day_index BETWEEN 1 AND 30
GROUP BY title HAVING total_views > 100000"""

PAGEVIEW_TABLE_LOAD = f"""{LOG_CTES}
SELECT view_date, view_hour, domain, title, count(*) AS line_count, sum(views)::BIGINT AS views
FROM records GROUP BY ALL"""

PAGEVIEW_DAILY_LOAD = f"""{LOG_CTES}
SELECT view_date, title, sum(views)::BIGINT AS views, count(*) AS line_count
FROM articles GROUP BY ALL"""

_CORRECTED_LINES = """(
    SELECT file_name, line FROM pageview_lines ANTI JOIN late_pageview_lines USING (file_name)
    UNION ALL
    SELECT file_name, line FROM late_pageview_lines
    QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name)
)"""

PAGEVIEW_BACKFILL_MERGE = f"""
WITH earlier AS ({LOG_CTES} SELECT * FROM series),
    later AS ({build_log_ctes(_CORRECTED_LINES)} SELECT * FROM series)
SELECT title,
    coalesce(earlier.total_views, 0) AS old_total,
    coalesce(later.total_views, 0) AS total_views,
    coalesce(later.daily_views, [0::BIGINT FOR day IN range(30)]) AS daily_views,
    CASE WHEN old_total <= 100000 THEN 'entered'
         WHEN coalesce(later.total_views, 0) <= 100000 THEN 'left'
         WHEN earlier.daily_views <> later.daily_views THEN 'changed'
         ELSE 'same' END AS status
FROM earlier FULL JOIN later USING (title)
WHERE earlier.total_views > 100000 OR later.total_views > 100000"""

TITLE_COMPLETION_JOB = f"""{LOG_CTES}, beginnings AS MATERIALIZED (
    SELECT left(lower(title), size) AS typed, left(lower(title), size - 1) AS before, title,
        total_views, count(*) OVER (PARTITION BY typed) AS matches
    FROM (SELECT *, unnest(range(1, length(lower(title)) + 1)) AS size FROM series)
)
SELECT typed,
    (row_number() OVER (PARTITION BY typed ORDER BY total_views DESC, title))::INT AS position,
    title, total_views, matches
FROM beginnings
WHERE before = '' OR before IN (SELECT typed FROM beginnings WHERE matches > 10)
QUALIFY position <= 10"""
