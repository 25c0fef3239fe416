"""Stored app records: JSON documents typed with fixed schemas.

A stored document is one JSON record per app.  It is read with a fixed
schema, never inferred: unknown keys are ignored and only the fields a job
selects are materialised.  Times inside Play records are RFC 3339 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions.json import epoch_to_ntz

SIMILAR_APP = ("struct<app_id:string,title:string,developer:string,score:double,score_text:string,"
               "price:double,currency:string>")
PERMISSION = "struct<`group`:string,permission:string>"
DATA_CATEGORY = "struct<category:string,data_types:array<struct<data_type:string,optional:boolean,purposes:string>>>"
DATA_SAFETY = (f"struct<collection:array<{DATA_CATEGORY}>,sharing:array<{DATA_CATEGORY}>,"
               "security_practices:array<string>>")

PLAY_RECORD = ", ".join([
    "app_id string", "country string", "language string", "title string", "description string",
    "description_html string", "summary string", "installs string", "min_installs bigint", "max_installs bigint",
    "score double", "score_text string", "ratings bigint", "reviews bigint",
    "histogram struct<`1`:bigint,`2`:bigint,`3`:bigint,`4`:bigint,`5`:bigint>",
    "price double", "currency string", "price_text string", "sale_end_time timestamp", "original_price double",
    "original_price_text string", "sale_text string", "available boolean", "in_app_purchases boolean",
    "in_app_purchases_range string", "size string", "min_api bigint", "target_api bigint",
    "min_android_version string", "developer string", "developer_id string", "developer_email string",
    "developer_website string", "developer_address string", "privacy_policy string", "genre_id string",
    "additional_genre_ids array<string>", "teacher_approved_age string", "icon string", "header_image string",
    "screenshots array<string>", "video string", "video_image string", "content_rating string",
    "content_rating_description string", "ad_supported boolean", "released timestamp", "updated timestamp",
    "version string", "recent_changes string", "recent_changes_time timestamp",
    f"similar array<{SIMILAR_APP}>", f"permissions array<{PERMISSION}>", f"data_safety {DATA_SAFETY}",
])

PRIVACY_CATEGORY = "struct<identifier:string,data_types:array<string>>"
PRIVACY_LABEL = (f"struct<identifier:string,data_categories:array<{PRIVACY_CATEGORY}>,"
                 f"purposes:array<struct<identifier:string,data_categories:array<{PRIVACY_CATEGORY}>>>>")

APPLE_RECORD = ", ".join([
    "app_id bigint", "bundle_id string", "title string", "url string", "description string", "icon string",
    "genres array<string>", "genre_ids array<bigint>", "primary_genre string", "primary_genre_id bigint",
    "content_rating string", "content_advisories array<string>", "languages array<string>", "size bigint",
    "required_os_version string", "released timestamp", "updated timestamp", "release_notes string",
    "version string", "price double", "currency string", "developer_id bigint", "developer string",
    "developer_url string", "developer_website string", "score double", "reviews bigint",
    "current_version_score double", "current_version_reviews bigint", "screenshots array<string>",
    "ipad_screenshots array<string>", "appletv_screenshots array<string>", "supported_devices array<string>",
    f"privacy_nutrition_labels array<{PRIVACY_LABEL}>", "scraped_when string",
])


def play_record(data: Column, fields: str = PLAY_RECORD) -> Column:
    """Typed struct of a stored Play record (pass a narrower DDL to read fewer fields)."""
    return F.from_json(data, fields)


def similar_ids(data: Column) -> Column:
    """The ordered IDs of a stored record's similar list (NULL when absent)."""
    rec = F.from_json(data, "similar array<struct<app_id:string>>")
    return F.transform(rec["similar"], lambda s: s["app_id"])


def read_play_documents(documents: DataFrame) -> DataFrame:
    """Stored Play rows typed with the record schema; ``scraped_when`` comes from the row."""
    return documents.select(
        F.col("app_id").alias("_row_app_id"), F.col("scraped_when").alias("_scraped_when"),
        play_record(F.col("data")).alias("r"),
    ).select(
        F.coalesce(F.col("r.app_id"), F.col("_row_app_id")).alias("app_id"),
        epoch_to_ntz(F.col("_scraped_when")).alias("scraped_when"),
        *[F.col(f"r.{c.split(' ')[0]}") for c in _top_level_fields(PLAY_RECORD) if c.split(" ")[0] != "app_id"],
    )


def _top_level_fields(ddl: str) -> list[str]:
    """Split a DDL field list on top-level commas."""
    fields, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur).strip())
    return fields


def read_apple_documents(documents: DataFrame) -> DataFrame:
    """Stored Apple rows; a record's own ``scraped_when`` text wins over the row's epoch seconds."""
    names = [c.split(" ")[0] for c in _top_level_fields(APPLE_RECORD)]
    rec = F.from_json(F.col("data"), APPLE_RECORD)
    return documents.select(
        F.col("app_id").alias("_row_app_id"), F.col("scraped_when").alias("_row_scraped_when"), rec.alias("r"),
    ).select(
        F.coalesce(F.col("r.app_id"), F.col("_row_app_id")).alias("app_id"),
        F.coalesce(F.col("r.scraped_when").try_cast("timestamp_ntz"),
                   epoch_to_ntz(F.col("_row_scraped_when"))).alias("scraped_when"),
        *[F.col(f"r.{n}") for n in names if n not in ("app_id", "scraped_when")],
    )


# The exported Play columns, in order; the stored record's ``similar`` list
# becomes the list of similar app IDs.
PLAY_EXPORT_COLUMNS = [
    "app_id", "scraped_when", "title", "description", "summary", "installs", "min_installs", "max_installs",
    "score", "ratings", "reviews", "histogram", "price", "currency", "sale_end_time", "original_price",
    "sale_text", "available", "in_app_purchases", "in_app_purchases_range", "min_api", "target_api",
    "min_android_version", "developer", "developer_id", "developer_email", "developer_website",
    "developer_address", "privacy_policy", "genre_id", "additional_genre_ids", "teacher_approved_age", "icon",
    "header_image", "screenshots", "video", "video_image", "content_rating", "content_rating_description",
    "ad_supported", "released", "updated", "version", "recent_changes", "recent_changes_time", "similar",
    "permissions", "data_safety",
]

# The exported Apple columns, in order.
APPLE_EXPORT_COLUMNS = [
    "app_id", "scraped_when", "bundle_id", "title", "description", "icon", "genres", "genre_ids",
    "primary_genre", "primary_genre_id", "content_rating", "content_advisories", "languages", "size",
    "required_os_version", "released", "updated", "price", "currency", "developer_id", "developer",
    "developer_url", "developer_website", "score", "reviews", "current_version_score", "current_version_reviews",
    "screenshots", "supported_devices", "privacy_nutrition_labels",
]

_NTZ = ("sale_end_time", "released", "updated", "recent_changes_time")


def play_export(documents: DataFrame, drop_without_similar: bool = False) -> DataFrame:
    """The Play app dataset: one row per app (its earliest stored row), 48 typed columns.

    Times become zone-less UTC timestamps and API levels 32-bit integers.
    ``drop_without_similar`` leaves out apps whose similar list is empty.
    """
    typed = read_play_documents(documents)
    first = typed.groupBy("app_id").agg(F.min_by(F.struct(*[c for c in typed.columns if c != "app_id"]),
                                                 "scraped_when").alias("_r")).select("app_id", "_r.*")
    cols = []
    for c in PLAY_EXPORT_COLUMNS:
        if c == "similar":
            cols.append(F.transform("similar", lambda s: s["app_id"]).alias("similar"))
        elif c in _NTZ:
            cols.append(_utc_ntz(F.col(c)).alias(c))
        elif c in ("min_api", "target_api"):
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    out = first.select(*cols)
    if drop_without_similar:
        out = out.filter(F.size("similar") > 0)
    return out


def apple_export(documents: DataFrame) -> DataFrame:
    """The Apple app dataset: one row per app (its earliest stored row), 30 typed columns."""
    typed = read_apple_documents(documents)
    first = typed.groupBy("app_id").agg(F.min_by(F.struct(*[c for c in typed.columns if c != "app_id"]),
                                                 "scraped_when").alias("_r")).select("app_id", "_r.*")
    return first.select(*[_utc_ntz(F.col(c)).alias(c) if c in ("released", "updated") else F.col(c)
                          for c in APPLE_EXPORT_COLUMNS])


def _utc_ntz(ts: Column) -> Column:
    """An instant as the zone-less UTC wall time, whatever the session zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
