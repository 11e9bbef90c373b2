"""Column names and warehouse table specifications shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

ORDER = "line_no"

CATEGORY_COLUMNS = ["media_type", "traffic_source", "content_category"]

NUMERIC_COLUMNS = [
    "likes", "comments", "shares", "saves",
    "reach", "impressions", "followers_gained",
    "caption_length", "hashtags_count", "engagement_rate",
]

TEXT_COLUMNS = ["post_id", "upload_date"] + CATEGORY_COLUMNS

# Export columns in file order, line_no first.
EXPORT_COLUMNS = [ORDER, "post_id", "upload_date", "media_type", "traffic_source",
                  "content_category"] + NUMERIC_COLUMNS

ENGAGEMENT_PARTS = ["likes", "comments", "shares", "saves"]

KPI_COLUMNS = ["total_engagement", "year_month", "engagement_growth_rate",
               "high_engagement_flag", "avg_engagement_by_media"]

CONTENT_ATTRIBUTES = ["media_type", "content_category", "caption_length", "hashtags_count"]

FACT_COLUMNS = [
    "post_id", "upload_date", "content_id", "media_id", "traffic_id",
    "likes", "comments", "shares", "saves",
    "reach", "impressions", "followers_gained", "engagement_rate",
    "total_engagement", "engagement_growth_rate",
    "high_engagement_flag", "avg_engagement_by_media", "traffic_source",
]

# The one fact column allowed to hold NULLs: the first month has no growth.
FACT_NULLABLE = ["engagement_growth_rate"]


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table: its columns with Spark SQL types, primary key and references.

    ``source`` maps warehouse column names back to star-schema column names.
    ``references`` maps a foreign-key column to the table whose key it names.
    ``max_chars`` gives the VARCHAR length of text columns.
    """

    name: str
    columns: list[tuple[str, str]]
    key: str
    source: dict[str, str]
    references: dict[str, str] = field(default_factory=dict)
    max_chars: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


TIME_DIM = WarehouseTable(
    "Time_Dim",
    [("UploadDate", "date"), ("Year", "int"), ("Month", "int"), ("Day", "int")],
    key="UploadDate",
    source={"UploadDate": "upload_date", "Year": "year", "Month": "month", "Day": "day"},
)

CONTENT_DIM = WarehouseTable(
    "Content_Dim",
    [("ContentID", "bigint"), ("MediaType", "string"), ("ContentCategory", "string"),
     ("CaptionLength", "int"), ("HashtagsCount", "int")],
    key="ContentID",
    source={"ContentID": "content_id", "MediaType": "media_type",
            "ContentCategory": "content_category", "CaptionLength": "caption_length",
            "HashtagsCount": "hashtags_count"},
    max_chars={"MediaType": 50, "ContentCategory": 50},
)

MEDIA_DIM = WarehouseTable(
    "Media_Dim",
    [("MediaID", "bigint"), ("MediaType", "string")],
    key="MediaID",
    source={"MediaID": "media_id", "MediaType": "media_type"},
    max_chars={"MediaType": 50},
)

TRAFFIC_DIM = WarehouseTable(
    "Traffic_Dim",
    [("TrafficID", "bigint"), ("TrafficSource", "string")],
    key="TrafficID",
    source={"TrafficID": "traffic_id", "TrafficSource": "traffic_source"},
    max_chars={"TrafficSource": 100},
)

POST_FACT = WarehouseTable(
    "Post_Fact",
    [("PostID", "string"), ("UploadDate", "date"), ("ContentID", "bigint"),
     ("MediaID", "bigint"), ("TrafficID", "bigint"), ("Likes", "int"), ("Comments", "int"),
     ("Shares", "int"), ("Saves", "int"), ("Reach", "int"), ("Impressions", "int"),
     ("FollowersGained", "int"), ("EngagementRate", "float"), ("TotalEngagement", "int"),
     ("EngagementGrowthRate", "float"), ("HighEngagementFlag", "tinyint"),
     ("AvgEngagementByMedia", "float"), ("TrafficSource", "string")],
    key="PostID",
    source={"PostID": "post_id", "UploadDate": "upload_date", "ContentID": "content_id",
            "MediaID": "media_id", "TrafficID": "traffic_id", "Likes": "likes",
            "Comments": "comments", "Shares": "shares", "Saves": "saves", "Reach": "reach",
            "Impressions": "impressions", "FollowersGained": "followers_gained",
            "EngagementRate": "engagement_rate", "TotalEngagement": "total_engagement",
            "EngagementGrowthRate": "engagement_growth_rate",
            "HighEngagementFlag": "high_engagement_flag",
            "AvgEngagementByMedia": "avg_engagement_by_media",
            "TrafficSource": "traffic_source"},
    references={"UploadDate": "Time_Dim", "ContentID": "Content_Dim",
                "MediaID": "Media_Dim", "TrafficID": "Traffic_Dim"},
    max_chars={"PostID": 50, "TrafficSource": 100},
)

# Load order: dimensions first, the fact last.
WAREHOUSE_TABLES = [TIME_DIM, CONTENT_DIM, MEDIA_DIM, TRAFFIC_DIM, POST_FACT]
TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}

# Names of the stored tables as a warehouse snapshot holds them.
SNAPSHOT_NAMES = {
    "Time_Dim": "loaded_time_dim",
    "Content_Dim": "loaded_content_dim",
    "Media_Dim": "loaded_media_dim",
    "Traffic_Dim": "loaded_traffic_dim",
    "Post_Fact": "loaded_post_fact",
}
