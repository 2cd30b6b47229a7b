"""Record layouts, default vocabularies and the catalog report registry."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve text fields of a film record, in declaration order.
CATALOG_FIELDS = (
    "director",
    "img",
    "hot",
    "play_time",
    "description",
    "stars",
    "score",
    "alias",
    "tags",
    "short_desc",
    "name",
    "play_url",
)

# The four fields of one user rating.
RATING_FIELDS = ("movie", "rate", "timeStamp", "uid")

# Layout of a landed line (both catalog and rating files land this way).
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Fallback label for a territory, release year or feature that is missing or unknown.
OTHER_LABEL = "其它"

# Default genre vocabulary (23 tags), matched exactly; 记录 is not 纪录.
DEFAULT_GENRES = (
    "剧情", "喜剧", "动作", "爱情", "惊悚", "犯罪", "悬疑", "战争", "科幻", "动画", "恐怖",
    "家庭", "传记", "冒险", "奇幻", "武侠", "历史", "运动", "歌舞", "音乐", "记录", "伦理",
    "西部",
)

# Default feature vocabulary (7 tags), matched exactly.
DEFAULT_FEATURES = ("院线", "自制电影", "独播", "原声", "粤语", "蓝光", "奥斯卡")

# Default release years: the strings 1900 to 2020 inclusive, compared as text.
DEFAULT_FIRST_YEAR = 1900
DEFAULT_LAST_YEAR = 2020

# The eleven catalog reports: destination table -> (label source, measure).
# "count" reports count rows per label; "mean" reports take the integer mean of
# the numeric popularity per label.
CATALOG_REPORTS = {
    "actor": ("stars", "count"),
    "director": ("director", "count"),
    "territory": ("territory", "count"),
    "release_time": ("release_year", "count"),
    "type": ("genre", "count"),
    "feature": ("feature", "count"),
    "on_line_time": ("runtime_bucket", "count"),
    "user_rate": ("score", "count"),
    "territory_show": ("territory", "mean"),
    "type_show": ("genre", "mean"),
    "user_rate_show": ("score", "mean"),
}

# Further popularity breakdowns computed by the same single-scan engine; they
# are analyses, not destination tables of the publishing job.
EXTRA_REPORTS = {
    "actor_show": ("stars", "mean"),
    "director_show": ("director", "mean"),
    "release_time_show": ("release_year", "mean"),
    "feature_show": ("feature", "mean"),
    "on_line_time_show": ("runtime_bucket", "mean"),
}

ALL_REPORTS = {**CATALOG_REPORTS, **EXTRA_REPORTS}

REPORT_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("cnt", T.LongType())]
)
TAGGED_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)
