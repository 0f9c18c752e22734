"""DuckDB common table expressions (CTEs) shared by the other ``*_sql`` modules."""

# DuckDB's url_decode fails on invalid UTF-8, so each line is tokenized into valid escape sequences
# (one character each), invalid escape sequences, and plain text.
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_THREE_BYTE_START = (
    f"(?:%e0%[ab][0-9a-f]|%e[1-9abcef]{_CONTINUATION_BYTE}|%ed%[89][0-9a-f])"
)
_FOUR_BYTE_START = f"(?:%f0%[9ab][0-9a-f]|%f[1-3]{_CONTINUATION_BYTE}|%f4%8[0-9a-f])"
_VALID_UTF8_SEQUENCE = (
    f"%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}"
    f"|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
)
_INVALID_UTF8_SEQUENCE = (
    f"{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_START}|%[0-9a-f][0-9a-f]"
)

LOG_CTES = rf"""
WITH decoded AS (
    SELECT *, array_to_string([
        CASE WHEN regexp_full_match(piece, '(?i){_VALID_UTF8_SEQUENCE}') THEN url_decode(piece)
             WHEN regexp_full_match(piece, '(?i){_INVALID_UTF8_SEQUENCE}') THEN chr(65533)
             ELSE piece END
        FOR piece IN regexp_extract_all(line, '(?i){_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}|%|[^%]+')], '') AS decoded
    FROM pageview_lines
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(decoded, '[[:space:]]*') THEN []
             ELSE regexp_split_to_array(
                 regexp_replace(decoded, '[[:space:]]+\z', ''), '[[:space:]]+') END AS fields,
        CASE WHEN regexp_full_match(file_name, 'pageviews-[0-9]{{8}}-[0-9]{{6}}(\.gz)?')
             THEN try_strptime(file_name[11:25], '%Y%m%d-%H%M%S') END AS logged_at
    FROM decoded
), parsed AS MATERIALIZED (
    SELECT *,
        logged_at::DATE AS view_date,
        hour(logged_at)::INT AS view_hour,
        (view_date - DATE '2018-03-08')::INT AS day_index,
        fields[1] AS domain,
        fields[2] AS title,
        CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
             THEN try_cast(fields[3] AS BIGINT) END AS views,
        regexp_matches(lower(title), '^(media|special|talk|topic|(book|category|draft'
            || '|education_program|file|gadget|gadget_definition|help|mediawiki|module|portal'
            || '|template|timedtext|user|wikipedia)(_talk)?):') AS namespace,
        regexp_matches(lower(title), '(_\(disambiguation\)|\.(djvu|flac|gif|ico|jpeg|jpg|mid'
            || '|oga|ogg|ogv|opus|png|svg|tif|tiff|txt|wav|webm|xcf))\z') AS suffix,
        title IN ('-', '404.php', 'Main_Page') AS special_page,
        regexp_matches(title, '^[a-z]') AS first_letter,
        view_date IS NOT NULL AND len(fields) = 4 AND views IS NOT NULL AS is_record,
        is_record AND domain IN ('en', 'en.m')
            AND NOT (namespace OR suffix OR special_page OR first_letter) AS is_article
    FROM split
), records AS (
    SELECT * FROM parsed WHERE is_record
), articles AS (
    SELECT * FROM parsed WHERE is_article
), clean AS (
    SELECT * FROM articles WHERE day_index BETWEEN 0 AND 29
), daily AS (
    SELECT view_date, day_index, title, sum(views)::BIGINT AS views FROM clean GROUP BY ALL
), days AS (
    SELECT title, day_index, DATE '2018-03-08' + day_index AS view_date,
        coalesce(views, 0) AS views
    FROM (SELECT title, unnest(range(30))::INT AS day_index FROM (SELECT DISTINCT title FROM clean))
    LEFT JOIN daily USING (title, day_index)
), series AS (
    SELECT title, sum(views)::BIGINT AS total_views, list(views ORDER BY day_index) AS daily_views
    FROM days GROUP BY title
), popular AS (
    SELECT * FROM series WHERE total_views > 100000
)"""


def build_log_ctes(source: str) -> str:
    """Return ``LOG_CTES`` rewritten to read log lines from another table or subquery."""
    return LOG_CTES.replace("FROM pageview_lines", f"FROM {source}")


GRAPH_CTES = """
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT fields[1] AS follower, fields[2] AS followee
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM follow_lines)
    WHERE len(fields) >= 2
), pairs AS (
    SELECT follower, followee, count(*) AS weight FROM edges GROUP BY ALL
), links AS (
    SELECT follower, followee FROM pairs WHERE follower <> followee
), neighbours AS (
    SELECT follower AS user_id, followee AS peer FROM links
    UNION SELECT followee, follower FROM links
), users AS (
    SELECT follower AS user_id FROM edges UNION SELECT followee FROM edges
), degrees AS (
    SELECT user_id,
        (SELECT count(*) FROM edges WHERE followee = user_id) AS in_degree,
        (SELECT count(*) FROM edges WHERE follower = user_id) AS out_degree
    FROM users
)"""

CHANGE_CTES = f"""{GRAPH_CTES}, changes AS (
    SELECT DISTINCT * FROM follow_changes
    WHERE change_kind IN ('follow', 'unfollow')
        AND changed_at IS NOT NULL AND follower IS NOT NULL AND followee IS NOT NULL
), last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY follower, followee ORDER BY changed_at DESC, change_id DESC) = 1
), final_pairs AS (
    SELECT follower, followee, changed_at, weight,
        coalesce(change_kind, 'follow') = 'follow' AS holds
    FROM pairs FULL JOIN last_changes USING (follower, followee)
)"""
