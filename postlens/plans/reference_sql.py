"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each constant is a complete query over the tables registered as views under
their own names (``post_export`` and the ``loaded_*`` tables). The tests run
them in DuckDB and compare the results with the Spark jobs. Floating results
are compared with a tolerance by the tests, not rounded here.
"""

from __future__ import annotations

from postlens.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
_CASED = r"\p{Ll}\p{Lu}\p{Lt}"
# Python-style white space stripped from both ends of category text.
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_CATS = ["media_type", "traffic_source", "content_category"]
_NUMS = ["likes", "comments", "shares", "saves", "reach", "impressions", "followers_gained",
         "caption_length", "hashtags_count", "engagement_rate"]


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    t = _tok(c)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END"


def _std(c: str) -> str:
    pieces = f"regexp_extract_all({c}, '[{_CASED}]+|[^{_CASED}]+')"
    titled = f"array_to_string(list_transform({pieces}, lambda p: upper(p[1]) || lower(p[2:])), '')"
    return f"regexp_replace(regexp_replace({titled}, '^{_SPACE}+', ''), '{_SPACE}+$', '')"


_TYPED = ("typed AS (SELECT line_no, " + _tok("post_id") + " AS post_id, "
          + _tok("upload_date") + " AS upload_date, "
          + ", ".join(f"{_tok(c)} AS {c}" for c in _CATS) + ", "
          + ", ".join(f"{_num(c)} AS {c}" for c in _NUMS) + " FROM post_export)")

_FILLS = ("fills AS (SELECT "
          + ", ".join(f"(SELECT {c} FROM typed WHERE {c} IS NOT NULL GROUP BY {c} "
                      f"ORDER BY count(*) DESC, {c} LIMIT 1) AS f_{c}" for c in _CATS) + ", "
          + ", ".join(f"(SELECT median({c}) FROM typed) AS f_{c}" for c in _NUMS) + ")")

_PARSED = (f"CASE WHEN regexp_full_match(upload_date, '{_TIME}') "
           "THEN TRY_CAST(replace(upload_date, 'T', ' ') AS TIMESTAMP) END")

_CLEAN_CTES = (
    "WITH " + _TYPED + ", " + _FILLS + ", "
    "dated AS (SELECT line_no, post_id, " + _PARSED + " AS upload_date, "
    + ", ".join(f"coalesce({c}, f_{c}) AS {c}" for c in _CATS + _NUMS)
    + " FROM typed, fills), "
    "clean AS (SELECT line_no, post_id, upload_date, "
    + ", ".join(f"{_std(c)} AS {c}" for c in _CATS) + ", " + ", ".join(_NUMS)
    + " FROM dated WHERE upload_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_no) = 1)"
)

_GROWTH = ("CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN "
           "CASE WHEN total_engagement > 0 THEN 'inf'::DOUBLE "
           "WHEN total_engagement < 0 THEN '-inf'::DOUBLE END "
           "ELSE total_engagement / prev - 1 END")

_KPI_CTES = (
    _CLEAN_CTES + ", "
    "posts AS (SELECT *, likes + comments + shares + saves AS total_engagement, "
    "strftime(upload_date, '%Y-%m') AS year_month FROM clean), "
    "monthly AS (SELECT year_month, count(*) AS posts, sum(total_engagement) AS total_engagement "
    "FROM posts GROUP BY year_month), "
    "growth AS (SELECT *, " + _GROWTH.replace("prev", "previous_total")
    + " AS engagement_growth_rate FROM (SELECT *, lag(total_engagement) OVER (ORDER BY year_month)"
    " AS previous_total FROM monthly)), "
    "kpi AS (SELECT p.*, g.engagement_growth_rate, "
    "CASE WHEN p.total_engagement > (SELECT avg(total_engagement) FROM posts) THEN 1 ELSE 0 END"
    " AS high_engagement_flag, "
    "avg(p.total_engagement) OVER (PARTITION BY p.media_type) AS avg_engagement_by_media "
    "FROM posts p LEFT JOIN growth g USING (year_month))"
)

READ_POST_EXPORT_SQL = "WITH " + _TYPED + " SELECT * FROM typed"

PARSE_UPLOAD_DATES_SQL = ("WITH " + _TYPED + " SELECT line_no, upload_date, " + _PARSED
                          + " AS upload_ts FROM typed")

STANDARDIZE_CATEGORIES_SQL = ("WITH " + _TYPED + " SELECT line_no, "
                              + ", ".join(f"{_std(c)} AS {c}" for c in _CATS) + " FROM typed")

DROP_INVALID_DATES_SQL = (
    "WITH " + _TYPED + " SELECT * REPLACE (" + _PARSED + " AS upload_date) FROM typed "
    "WHERE " + _PARSED + " IS NOT NULL")

DEDUPE_POSTS_KEEP_FIRST_SQL = (
    "WITH " + _TYPED + ", d AS (SELECT * REPLACE (" + _PARSED + " AS upload_date) FROM typed) "
    "SELECT * FROM d WHERE upload_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_no) = 1")

IMPUTE_CATEGORY_MODE_SQL = (
    "WITH " + _TYPED + ", " + _FILLS + " SELECT line_no, "
    + ", ".join(f"coalesce({c}, f_{c}) AS {c}" for c in _CATS) + " FROM typed, fills")

IMPUTE_NUMERIC_MEDIAN_SQL = (
    "WITH " + _TYPED + ", " + _FILLS + " SELECT line_no, "
    + ", ".join(f"coalesce({c}, f_{c}) AS {c}" for c in _NUMS) + " FROM typed, fills")

CLEAN_POSTS_SQL = _CLEAN_CTES + " SELECT * FROM clean"

TOTAL_ENGAGEMENT_SQL = (_CLEAN_CTES + " SELECT line_no, post_id, "
                        "likes + comments + shares + saves AS total_engagement FROM clean")

POST_DATE_PARTS_SQL = (_CLEAN_CTES + " SELECT line_no, upload_date, "
                       "strftime(upload_date, '%Y-%m') AS year_month, "
                       "CAST(year(upload_date) AS INTEGER) AS year, "
                       "CAST(month(upload_date) AS INTEGER) AS month, "
                       "CAST(day(upload_date) AS INTEGER) AS day FROM clean")

MONTHLY_ENGAGEMENT_SQL = _KPI_CTES + " SELECT year_month, posts, total_engagement FROM monthly"

ENGAGEMENT_GROWTH_SQL = (_KPI_CTES + " SELECT year_month, total_engagement, previous_total, "
                         "engagement_growth_rate FROM growth")

HIGH_ENGAGEMENT_FLAG_SQL = (_KPI_CTES + " SELECT line_no, total_engagement, "
                            "high_engagement_flag FROM kpi")

AVG_ENGAGEMENT_BY_MEDIA_SQL = (_KPI_CTES + " SELECT media_type, count(*) AS posts, "
                               "avg(total_engagement) AS avg_engagement_by_media "
                               "FROM posts GROUP BY media_type")

ADD_POST_KPIS_SQL = (_KPI_CTES + " SELECT line_no, post_id, upload_date, media_type, "
                     "traffic_source, content_category, " + ", ".join(_NUMS)
                     + ", total_engagement, year_month, engagement_growth_rate, "
                     "high_engagement_flag, avg_engagement_by_media FROM kpi")

_DIMS = (
    _KPI_CTES + ", "
    "content_dim AS (SELECT media_type, content_category, caption_length, hashtags_count, "
    "row_number() OVER (ORDER BY min(line_no)) AS content_id FROM kpi "
    "GROUP BY media_type, content_category, caption_length, hashtags_count), "
    "media_dim AS (SELECT media_type, row_number() OVER (ORDER BY min(line_no)) AS media_id "
    "FROM kpi GROUP BY media_type), "
    "traffic_dim AS (SELECT traffic_source, row_number() OVER (ORDER BY min(line_no)) "
    "AS traffic_id FROM kpi GROUP BY traffic_source)"
)

TIME_DIM_SQL = (_KPI_CTES + " SELECT DISTINCT upload_date, CAST(year(upload_date) AS INTEGER) AS year, "
                "CAST(month(upload_date) AS INTEGER) AS month, "
                "CAST(day(upload_date) AS INTEGER) AS day FROM kpi")

CONTENT_DIM_SQL = _DIMS + " SELECT * FROM content_dim"
MEDIA_DIM_SQL = _DIMS + " SELECT * FROM media_dim"
TRAFFIC_DIM_SQL = _DIMS + " SELECT * FROM traffic_dim"

_FACT = (
    _DIMS + ", fact AS (SELECT k.*, c.content_id, coalesce(m.media_id, 0) AS media_id, "
    "coalesce(t.traffic_id, 0) AS traffic_id FROM kpi k "
    "LEFT JOIN content_dim c ON k.media_type IS NOT DISTINCT FROM c.media_type "
    "AND k.content_category IS NOT DISTINCT FROM c.content_category "
    "AND k.caption_length IS NOT DISTINCT FROM c.caption_length "
    "AND k.hashtags_count IS NOT DISTINCT FROM c.hashtags_count "
    "LEFT JOIN media_dim m ON k.media_type IS NOT DISTINCT FROM m.media_type "
    "LEFT JOIN traffic_dim t ON k.traffic_source IS NOT DISTINCT FROM t.traffic_source)"
)

ASSIGN_FACT_KEYS_SQL = _FACT + " SELECT line_no, post_id, content_id, media_id, traffic_id FROM fact"

BUILD_STAR_SCHEMA_SQL = (
    _FACT + " SELECT post_id, upload_date, content_id, media_id, traffic_id, likes, comments, "
    "shares, saves, reach, impressions, followers_gained, engagement_rate, total_engagement, "
    "engagement_growth_rate, high_engagement_flag, avg_engagement_by_media, traffic_source FROM fact")

MEDIA_PERFORMANCE_SQL = (
    _FACT + " SELECT m.media_type, count(*) AS posts, avg(total_engagement) AS avg_total_engagement, "
    "avg(engagement_rate) AS avg_engagement_rate, avg(high_engagement_flag) AS high_engagement_share "
    "FROM fact f LEFT JOIN media_dim m USING (media_id) GROUP BY m.media_type")

REACH_TREND_SQL = (
    _FACT + " SELECT CAST(year(upload_date) AS INTEGER) AS year, "
    "CAST(month(upload_date) AS INTEGER) AS month, count(*) AS posts, "
    "sum(total_engagement) AS total_engagement, sum(reach) AS reach, "
    "sum(impressions) AS impressions, max(engagement_growth_rate) AS engagement_growth_rate "
    "FROM fact GROUP BY 1, 2")

TRAFFIC_PERFORMANCE_SQL = (
    _FACT + " SELECT t.traffic_source, count(*) AS posts, sum(reach) AS reach, "
    "sum(reach) / nullif(sum(sum(reach)) OVER (), 0) AS reach_share, "
    "sum(followers_gained) AS followers_gained "
    "FROM fact f LEFT JOIN traffic_dim t USING (traffic_id) GROUP BY t.traffic_source")

CATEGORY_MEDIA_PERFORMANCE_SQL = (
    _KPI_CTES + " SELECT content_category, media_type, count(*) AS posts, "
    "avg(total_engagement) AS avg_total_engagement, avg(engagement_rate) AS avg_engagement_rate, "
    "avg(reach) AS avg_reach, sum(followers_gained) AS followers_gained FROM kpi GROUP BY 1, 2")

HASHTAG_COUNT_PERFORMANCE_SQL = (
    _KPI_CTES + " SELECT hashtags_count, count(*) AS posts, avg(engagement_rate) AS "
    "avg_engagement_rate, avg(reach) AS avg_reach, avg(total_engagement) AS avg_total_engagement "
    "FROM kpi GROUP BY 1")

MONTHLY_GROWTH_BY_MEDIA_SQL = (
    _KPI_CTES + ", mm AS (SELECT media_type, year_month, count(*) AS posts, "
    "sum(total_engagement) AS total_engagement FROM kpi GROUP BY 1, 2), "
    "mp AS (SELECT *, lag(total_engagement) OVER (PARTITION BY media_type ORDER BY year_month) "
    "AS prev FROM mm) SELECT media_type, year_month, posts, total_engagement, "
    + _GROWTH + " AS engagement_growth_rate FROM mp")

TOP_POSTS_PER_MONTH_SQL = (
    _KPI_CTES + " SELECT year_month, CAST(rank AS INTEGER) AS rank, post_id, media_type, "
    "total_engagement FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY "
    "total_engagement DESC NULLS LAST, post_id ASC NULLS LAST) AS rank FROM kpi) WHERE rank <= 10")

DAILY_POST_VOLUME_SQL = (
    _KPI_CTES + " SELECT CAST(upload_date AS DATE) AS upload_day, count(*) AS posts, "
    "count(DISTINCT upload_date) AS distinct_times, sum(total_engagement) AS total_engagement, "
    "sum(reach) AS reach FROM kpi GROUP BY 1")

HOT_DAY_SHARE_SQL = (
    _KPI_CTES + ", d AS (SELECT CAST(upload_date AS DATE) AS upload_day, count(*) AS posts, "
    "sum(total_engagement) AS total_engagement FROM kpi GROUP BY 1) "
    "SELECT upload_day, posts, posts / (SELECT sum(posts) FROM d) AS share, "
    "total_engagement / (SELECT sum(total_engagement) FROM d) AS engagement_share FROM d "
    "WHERE posts > 5 * (SELECT median(posts) FROM d)")

MEDIA_MIX_BY_MONTH_SQL = (
    _KPI_CTES + " SELECT year_month, media_type, count(*) AS posts, "
    "count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share, "
    "avg(engagement_rate) AS avg_engagement_rate FROM kpi GROUP BY 1, 2")

FOLLOWER_DRIVERS_SQL = (
    _KPI_CTES + ", m AS (SELECT unnest(['likes', 'comments', 'shares', 'saves', 'reach', "
    "'impressions', 'caption_length', 'hashtags_count', 'engagement_rate', 'total_engagement']) "
    "AS measure), v AS (SELECT m.measure, CASE m.measure WHEN 'likes' THEN likes "
    "WHEN 'comments' THEN comments WHEN 'shares' THEN shares WHEN 'saves' THEN saves "
    "WHEN 'reach' THEN reach WHEN 'impressions' THEN impressions "
    "WHEN 'caption_length' THEN caption_length WHEN 'hashtags_count' THEN hashtags_count "
    "WHEN 'engagement_rate' THEN engagement_rate ELSE total_engagement END AS x, "
    "followers_gained AS y FROM kpi, m) "
    "SELECT measure, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs, "
    "CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 "
    "AND stddev_pop(x) FILTER (WHERE y IS NOT NULL) * stddev_pop(y) FILTER (WHERE x IS NOT NULL) > 0 "
    "THEN covar_pop(x, y) / (stddev_pop(x) FILTER (WHERE y IS NOT NULL) * "
    "stddev_pop(y) FILTER (WHERE x IS NOT NULL)) END AS correlation FROM v GROUP BY measure")

DUPLICATE_POST_REPORT_SQL = (
    "SELECT post_id, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no, "
    "count(DISTINCT (upload_date, media_type, traffic_source, content_category, likes, comments, "
    "shares, saves, reach, impressions, followers_gained, caption_length, hashtags_count, "
    "engagement_rate)) AS distinct_versions FROM post_export GROUP BY post_id HAVING count(*) >= 2")

LATE_LINE_REPORT_SQL = (
    "WITH v AS (SELECT line_no, " + _PARSED.replace("upload_date", _tok("upload_date"))
    + " AS ts FROM post_export), w AS (SELECT * FROM v WHERE ts IS NOT NULL), "
    "p AS (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    " AS prior FROM w), q AS (SELECT *, epoch_us(prior) - epoch_us(ts) AS gap FROM p) "
    "SELECT strftime(ts, '%Y-%m') AS year_month, count(*) AS lines, "
    "count(*) FILTER (WHERE gap > 86400000000) AS late_lines, "
    "max(gap / 3600000000.0) FILTER (WHERE gap > 86400000000) AS max_delay_hours FROM q GROUP BY 1")

WAREHOUSE_ORPHAN_FACTS_SQL = (
    "SELECT PostID, 'UploadDate' AS reference, strftime(UploadDate, '%Y-%m-%d') AS missing_value "
    "FROM loaded_post_fact WHERE UploadDate IS NOT NULL AND UploadDate NOT IN "
    "(SELECT UploadDate FROM loaded_time_dim) UNION ALL "
    "SELECT PostID, 'ContentID', CAST(ContentID AS VARCHAR) FROM loaded_post_fact "
    "WHERE ContentID IS NOT NULL AND ContentID NOT IN (SELECT ContentID FROM loaded_content_dim) "
    "UNION ALL SELECT PostID, 'MediaID', CAST(MediaID AS VARCHAR) FROM loaded_post_fact "
    "WHERE MediaID IS NOT NULL AND MediaID NOT IN (SELECT MediaID FROM loaded_media_dim) "
    "UNION ALL SELECT PostID, 'TrafficID', CAST(TrafficID AS VARCHAR) FROM loaded_post_fact "
    "WHERE TrafficID IS NOT NULL AND TrafficID NOT IN (SELECT TrafficID FROM loaded_traffic_dim)")

WAREHOUSE_MONTHLY_REPORT_SQL = (
    "SELECT t.Year, t.Month, m.MediaType, count(*) AS posts, "
    "CAST(sum(f.TotalEngagement) AS BIGINT) AS total_engagement, CAST(sum(f.Reach) AS BIGINT) AS reach, "
    "avg(CAST(f.EngagementRate AS DOUBLE)) AS avg_engagement_rate FROM loaded_post_fact f "
    "LEFT JOIN loaded_time_dim t USING (UploadDate) LEFT JOIN loaded_media_dim m USING (MediaID) "
    "GROUP BY 1, 2, 3")


def _profile(stage: str, source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
        f"AS nulls, count(*) AS rows FROM {source}" for c in cols)


_ALL = ["post_id", "upload_date"] + _CATS + _NUMS

NULL_PROFILE_SQL = (_CLEAN_CTES + " " + _profile("raw", "typed", _ALL) + " UNION ALL "
                    + _profile("clean", "clean", _ALL))

CLEANING_AUDIT_SQL = (
    _CLEAN_CTES + ", valid AS (SELECT count(*) AS n FROM dated WHERE upload_date IS NOT NULL) "
    "SELECT 'input_rows' AS measure, NULL::VARCHAR AS value, (SELECT count(*) FROM typed)::DOUBLE AS number "
    "UNION ALL SELECT 'input_columns', NULL, 15 "
    "UNION ALL SELECT 'dropped_invalid_date', NULL, (SELECT count(*) FROM typed) - (SELECT n FROM valid) "
    "UNION ALL SELECT 'removed_duplicates', NULL, (SELECT n FROM valid) - (SELECT count(*) FROM clean) "
    "UNION ALL SELECT 'clean_rows', NULL, (SELECT count(*) FROM clean) "
    + " ".join(f"UNION ALL SELECT 'fill_{c}', (SELECT f_{c} FROM fills), NULL" for c in _CATS) + " "
    + " ".join(f"UNION ALL SELECT 'fill_{c}', NULL, (SELECT f_{c} FROM fills)" for c in _NUMS))

_RAW_COLS = ["post_id", "upload_date"] + _CATS + _NUMS

QUARANTINE_REJECTED_LINES_SQL = (
    "WITH k AS (SELECT *, " + _tok("post_id") + " AS _key, "
    + _PARSED.replace("upload_date", _tok("upload_date")) + " AS _ts FROM post_export), "
    "v AS (SELECT *, min(line_no) OVER (PARTITION BY _key) AS kept FROM k WHERE _ts IS NOT NULL) "
    "SELECT line_no, 'invalid_date' AS reason, NULL::BIGINT AS kept_line_no, "
    + ", ".join(_RAW_COLS) + " FROM k WHERE _ts IS NULL UNION ALL "
    "SELECT line_no, 'duplicate', kept, " + ", ".join(_RAW_COLS) + " FROM v WHERE line_no <> kept")


def _int(c: str) -> str:
    return (f"CAST(least(greatest(round(CAST({c} AS DOUBLE)), -2147483648), 2147483647) AS INTEGER)")


def _float(c: str) -> str:
    return (f"CASE WHEN isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS FLOAT)) THEN NULL "
            f"ELSE CAST({c} AS FLOAT) END")


_CONFORMED_FACT = (
    "SELECT left(post_id, 50) AS PostID, CAST(upload_date AS DATE) AS UploadDate, "
    + _int("content_id") + " AS ContentID, " + _int("media_id") + " AS MediaID, "
    + _int("traffic_id") + " AS TrafficID, " + _int("likes") + " AS Likes, "
    + _int("comments") + " AS Comments, " + _int("shares") + " AS Shares, "
    + _int("saves") + " AS Saves, " + _int("reach") + " AS Reach, "
    + _int("impressions") + " AS Impressions, " + _int("followers_gained") + " AS FollowersGained, "
    + _float("engagement_rate") + " AS EngagementRate, " + _int("total_engagement")
    + " AS TotalEngagement, " + _float("engagement_growth_rate") + " AS EngagementGrowthRate, "
    "CAST(high_engagement_flag AS TINYINT) AS HighEngagementFlag, "
    + _float("avg_engagement_by_media") + " AS AvgEngagementByMedia, "
    "left(traffic_source, 100) AS TrafficSource FROM fact")

CONFORM_WAREHOUSE_TYPES_SQL = _FACT + " " + _CONFORMED_FACT

ENFORCE_FOREIGN_KEYS_SQL = (
    _FACT + ", cf AS (" + _CONFORMED_FACT + "), "
    "tk AS (SELECT UploadDate AS k FROM loaded_time_dim UNION SELECT CAST(upload_date AS DATE) FROM kpi), "
    "ck AS (SELECT ContentID AS k FROM loaded_content_dim UNION SELECT content_id FROM content_dim), "
    "mk AS (SELECT MediaID AS k FROM loaded_media_dim UNION SELECT media_id FROM media_dim), "
    "rk AS (SELECT TrafficID AS k FROM loaded_traffic_dim UNION SELECT traffic_id FROM traffic_dim), "
    "chk AS (SELECT PostID, "
    "UploadDate IS NULL OR UploadDate IN (SELECT k FROM tk) AS ok_t, "
    "ContentID IS NULL OR ContentID IN (SELECT k FROM ck) AS ok_c, "
    "MediaID IS NULL OR MediaID IN (SELECT k FROM mk) AS ok_m, "
    "TrafficID IS NULL OR TrafficID IN (SELECT k FROM rk) AS ok_r FROM cf) "
    "SELECT PostID, ok_t AND ok_c AND ok_m AND ok_r AS accepted, "
    "CASE WHEN NOT (ok_t AND ok_c AND ok_m AND ok_r) THEN concat_ws(',', "
    "CASE WHEN NOT ok_t THEN 'UploadDate' END, CASE WHEN NOT ok_c THEN 'ContentID' END, "
    "CASE WHEN NOT ok_m THEN 'MediaID' END, CASE WHEN NOT ok_r THEN 'TrafficID' END) END "
    "AS failed_reference FROM chk")

_STALE = [("likes", "Likes"), ("comments", "Comments"), ("shares", "Shares"), ("saves", "Saves"),
          ("reach", "Reach"), ("impressions", "Impressions"),
          ("followers_gained", "FollowersGained")]

STALE_FACT_REPORT_SQL = (
    _CLEAN_CTES + ", j AS (SELECT f.*, " + ", ".join(
        f"CAST(round(c.{n}) AS BIGINT) AS n_{n}" for n, _ in _STALE)
    + ", CAST(round(c.likes + c.comments + c.shares + c.saves) AS BIGINT) AS new_total "
    "FROM loaded_post_fact f JOIN clean c ON f.PostID = c.post_id) "
    "SELECT PostID, TotalEngagement AS stored_total, new_total, concat_ws(',', "
    + ", ".join(f"CASE WHEN CAST({s} AS BIGINT) IS DISTINCT FROM n_{n} THEN '{n}' END"
                for n, s in _STALE)
    + ") AS changed_columns FROM j WHERE "
    + " OR ".join(f"CAST({s} AS BIGINT) IS DISTINCT FROM n_{n}" for n, s in _STALE))

WAREHOUSE_TIME_ROWS_SQL = (
    _KPI_CTES + ", d AS (SELECT CAST(upload_date AS DATE) AS UploadDate, "
    "count(DISTINCT upload_date) AS timestamps FROM kpi GROUP BY 1) "
    "SELECT d.UploadDate, CAST(year(d.UploadDate) AS INTEGER) AS Year, "
    "CAST(month(d.UploadDate) AS INTEGER) AS Month, CAST(day(d.UploadDate) AS INTEGER) AS Day, "
    "d.timestamps, d.UploadDate IN (SELECT UploadDate FROM loaded_time_dim) AS already_stored FROM d")


def _continued(label: str, new_sql: str, stored_sql: str, attrs: list[str]) -> str:
    on = " AND ".join(f"n.{a} IS NOT DISTINCT FROM s.{a}" for a in attrs)
    value = "concat_ws('|', " + ", ".join(f"coalesce(CAST(m.{a} AS VARCHAR), '')" for a in attrs) + ")"
    return (
        f"SELECT '{label}' AS dimension, {value} AS value, coalesce(m.skey, "
        f"(SELECT coalesce(max(k), 0) FROM ({stored_sql})) + "
        f"row_number() OVER (PARTITION BY m.skey IS NULL ORDER BY m.ord)) AS key_id, "
        f"CASE WHEN m.skey IS NULL THEN 'new' ELSE 'stored' END AS status FROM ("
        f"SELECT n.*, s.skey FROM (SELECT {', '.join(attrs)}, min(ord) AS ord FROM ({new_sql}) "
        f"GROUP BY ALL) n LEFT JOIN (SELECT {', '.join(attrs)}, min(k) AS skey FROM ({stored_sql}) "
        f"GROUP BY ALL) s ON {on}) m")


CONTINUE_DIMENSION_KEYS_SQL = (
    _DIMS + " "
    + _continued("content_dim",
                 "SELECT left(media_type, 50) AS MediaType, left(content_category, 50) AS ContentCategory, "
                 + _int("caption_length") + " AS CaptionLength, " + _int("hashtags_count")
                 + " AS HashtagsCount, content_id AS ord FROM content_dim",
                 "SELECT MediaType, ContentCategory, CaptionLength, HashtagsCount, ContentID AS k "
                 "FROM loaded_content_dim",
                 ["MediaType", "ContentCategory", "CaptionLength", "HashtagsCount"])
    + " UNION ALL "
    + _continued("media_dim", "SELECT left(media_type, 50) AS MediaType, media_id AS ord FROM media_dim",
                 "SELECT MediaType, MediaID AS k FROM loaded_media_dim", ["MediaType"])
    + " UNION ALL "
    + _continued("traffic_dim",
                 "SELECT left(traffic_source, 100) AS TrafficSource, traffic_id AS ord FROM traffic_dim",
                 "SELECT TrafficSource, TrafficID AS k FROM loaded_traffic_dim", ["TrafficSource"]))

ENSURE_ENGAGEMENT_RATE_SQL = (
    _KPI_CTES + " SELECT line_no, total_engagement, engagement_rate FROM kpi "
    "WHERE engagement_rate IS NOT NULL AND NOT isnan(engagement_rate) AND NOT isinf(engagement_rate)")

_Z = ["likes", "comments", "shares", "saves", "engagement_rate"]

STANDARD_SCALE_SQL = (
    _KPI_CTES + ", r AS (SELECT line_no, " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in _Z)
    + " FROM kpi WHERE engagement_rate IS NOT NULL AND NOT isinf(engagement_rate)) "
    "SELECT line_no, " + ", ".join(
        f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}_z"
        for c in _Z) + " FROM r")
