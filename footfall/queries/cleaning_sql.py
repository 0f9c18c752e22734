"""DuckDB reference SQL for the results of ``footfall.queries.cleaning``."""

from footfall.queries.inputs_sql import LOG_CTES

READ_PAGEVIEW_LINES = f"""{LOG_CTES}
SELECT file_name, view_date, view_hour, line FROM parsed WHERE line IS NOT NULL"""

DECODE_LINES = f"{LOG_CTES} SELECT file_name, line, decoded, fields FROM parsed"

TOKENIZE_LINES = f"{LOG_CTES} SELECT view_date, fields FROM parsed"

FILTER_FIELD_COUNT = f"{TOKENIZE_LINES} WHERE len(fields) = 4"

PROJECT_PAGEVIEWS = f"""{LOG_CTES}
SELECT view_date, domain, title, views FROM parsed WHERE len(fields) = 4"""

FILTER_DOMAIN = f"{PROJECT_PAGEVIEWS} AND domain IN ('en', 'en.m')"

FILTER_NAMESPACE = f"{PROJECT_PAGEVIEWS} AND NOT namespace"

FILTER_SUFFIX = f"{PROJECT_PAGEVIEWS} AND NOT suffix"

FILTER_SPECIAL_PAGES = f"{PROJECT_PAGEVIEWS} AND NOT special_page"

FILTER_FIRST_LETTER = f"{PROJECT_PAGEVIEWS} AND NOT first_letter"

WITH_DAY_INDEX = f"""{LOG_CTES}
SELECT view_date, day_index, line FROM parsed WHERE day_index BETWEEN 0 AND 29"""

CLEAN_PAGEVIEWS = (
    f"{LOG_CTES} SELECT view_date, day_index, domain, title, views FROM clean"
)

TITLE_RULE_FLAGS = f"""{LOG_CTES}
SELECT title, sum(views)::BIGINT AS views, namespace, suffix, special_page, first_letter
FROM records GROUP BY ALL"""

PAGEVIEW_FILTER_FUNNEL = f"""{LOG_CTES}, reached AS (
    SELECT CASE
        WHEN line IS NULL OR len(fields) <> 4 THEN 1
        WHEN domain NOT IN ('en', 'en.m') THEN 2
        WHEN namespace THEN 3
        WHEN suffix THEN 4
        WHEN special_page THEN 5
        WHEN first_letter THEN 6
        WHEN day_index IS NULL OR day_index NOT BETWEEN 0 AND 29 THEN 7
        WHEN views IS NULL THEN 8
        ELSE 9 END AS last_step
    FROM parsed
), steps AS (
    SELECT unnest(range(1, 10))::INT AS step, unnest(['field_count', 'domain', 'namespace',
        'suffix', 'special_page', 'first_letter', 'date', 'count', 'kept']) AS outcome
)
SELECT step, outcome,
    (SELECT count(*) FROM reached WHERE last_step = step) AS line_count,
    (SELECT count(*) FROM reached WHERE last_step > least(step, 8)) AS remaining
FROM steps"""

LOG_HOUR_AUDIT = f"""{LOG_CTES}, calendar AS (
    SELECT range::DATE AS view_date, hour(range)::INT AS view_hour
    FROM range(TIMESTAMP '2018-03-08', TIMESTAMP '2018-04-07', INTERVAL 1 HOUR)
), hours AS (
    SELECT view_date, view_hour,
        count(file_name) AS line_count,
        count(*) FILTER (NOT is_record) AS malformed_lines,
        coalesce(sum(views) FILTER (is_article), 0)::BIGINT AS clean_views
    FROM calendar LEFT JOIN parsed USING (view_date, view_hour)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN line_count = 0 THEN 'missing'
    WHEN line_count > 10 * (SELECT median(line_count) FROM hours WHERE line_count > 0)
        THEN 'flooded'
    ELSE 'ok' END AS status
FROM hours"""

ENCODING_AUDIT = f"""{LOG_CTES}
SELECT view_date,
    count(line) AS line_count,
    count(*) FILTER (regexp_matches(line, '%[[:xdigit:]]{{2}}')) AS escaped_lines,
    count(*) FILTER (contains(regexp_replace(line, '%[[:xdigit:]]{{2}}', '', 'g'), '%'))
        AS stray_percent_lines,
    count(*) FILTER (len(string_split(decoded, chr(65533))) > len(string_split(line, chr(65533))))
        AS broken_utf8_lines,
    count(*) FILTER (regexp_matches(decoded, '%[[:xdigit:]]{{2}}')) AS double_encoded_lines
FROM parsed GROUP BY view_date"""
