"""Play Store extraction: typed records from positional JSON payloads.

Each captured ``play_app`` response carries three RPC results by slot: 0 the
app details, 1 the similar apps, 2 the data-safety section.  ``play_price``
responses carry one details result for a foreign country.  Payloads are
parsed once into Variants (``payload_v``) and every field below is a native
expression over that value, so a whole table is typed in one narrow pass
with no Python in the loop (except HTML descriptions, see ``html_to_text``).

Field errors never raise: each row carries an ``error`` flag or a list of
failing paths, and a bad record becomes a row with a status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions import json as J
from appsift.functions.html import html_to_text
from appsift.operators.responses import play_envelopes

# Details payload layout: (column, index path, kind, required).  Kinds are
# string, int, float, time (epoch seconds) and strings (a list of strings).
DETAIL_FIELDS = [
    ("title", "1.2.0.0", "string", True),
    ("description_html", "1.2.72.0.1", "string", True),
    ("summary", "1.2.73.0.1", "string", False),
    ("installs", "1.2.13.0", "string", False),
    ("min_installs", "1.2.13.1", "int", False),
    ("max_installs", "1.2.13.2", "int", False),
    ("score", "1.2.51.0.1", "float", False),
    ("score_text", "1.2.51.0.0", "string", False),
    ("ratings", "1.2.51.2.1", "int", False),
    ("reviews", "1.2.51.3.1", "int", False),
    ("star_1", "1.2.51.1.1.1", "int", False),
    ("star_2", "1.2.51.1.2.1", "int", False),
    ("star_3", "1.2.51.1.3.1", "int", False),
    ("star_4", "1.2.51.1.4.1", "int", False),
    ("star_5", "1.2.51.1.5.1", "int", False),
    ("price_micros", "1.2.57.0.0.0.0.1.0.0", "float", False),
    ("currency", "1.2.57.0.0.0.0.1.0.1", "string", False),
    ("price_text_raw", "1.2.57.0.0.0.0.1.0.2", "string", False),
    ("sale_end_time", "1.2.57.0.0.0.0.14.0.0", "time", False),
    ("original_price_micros", "1.2.57.0.0.0.0.1.1.0", "float", False),
    ("original_price_text", "1.2.57.0.0.0.0.1.1.2", "string", False),
    ("available_code", "1.2.42.0", "int", True),
    ("in_app_purchases_range", "1.2.19.0", "string", False),
    ("min_api", "1.2.140.1.1.0.0.0", "int", False),
    ("target_api", "1.2.140.1.0.0.0", "int", False),
    ("min_android_version", "1.2.140.1.1.0.0.1", "string", False),
    ("developer", "1.2.68.0", "string", True),
    ("developer_url", "1.2.68.1.4.2", "string", True),
    ("developer_email", "1.2.69.1.0", "string", False),
    ("developer_website", "1.2.69.0.5.2", "string", False),
    ("developer_address", "1.2.69.2.0", "string", False),
    ("privacy_policy", "1.2.99.0.5.2", "string", False),
    ("genre_id", "1.2.79.0.0.2", "string", True),
    ("additional_genre_ids", "1.2.118.#.0.0.2", "strings", False),
    ("teacher_approved_age", "1.2.111.1", "string", False),
    ("icon", "1.2.95.0.3.2", "string", False),
    ("header_image", "1.2.96.0.3.2", "string", False),
    ("screenshots", "1.2.78.0.#.3.2", "strings", False),
    ("video", "1.2.100.0.0.3.2", "string", False),
    ("video_image", "1.2.100.0.1.3.2", "string", False),
    ("content_rating", "1.2.9.0", "string", False),
    ("content_rating_description", "1.2.9.6.1", "string", False),
    ("released", "1.2.10.1.0", "time", False),
    ("updated", "1.2.145.0.1.0", "time", True),
    ("version", "1.2.140.0.0.0", "string", False),
    ("recent_changes", "1.2.144.1.1", "string", False),
    ("recent_changes_time", "1.2.144.2.0", "time", False),
]
AD_SUPPORTED_PATH = "1.2.48.0"
PERMISSIONS_PATH = "1.2.74.2"
DEVELOPER_URL_PATH = "1.2.68.1.4.2"
PRICE_PATH = "1.2.57.0.0.0.0.1.0.0"
CURRENCY_PATH = "1.2.57.0.0.0.0.1.0.1"
PRICE_TEXT_PATH = "1.2.57.0.0.0.0.1.0.2"
ORIGINAL_PRICE_PATH = "1.2.57.0.0.0.0.1.1.0"
AVAILABLE_PATH = "1.2.42.0"
IN_APP_PURCHASES_PATH = "1.2.19.0"
TIME_FIELDS = [
    ("released", "1.2.10.1.0"),
    ("updated", "1.2.145.0.1.0"),
    ("sale_end_time", "1.2.57.0.0.0.0.14.0.0"),
    ("recent_changes_time", "1.2.144.2.0"),
]

# Similar apps: the list's path in the slot-1 payload, then per item
# (column, path, kind, required).
SIMILAR_LIST_PATH = "1.1.1.21.0"
SIMILAR_FIELDS = [
    ("similar_id", "0.0", "string", True),
    ("title", "3", "string", True),
    ("developer", "14", "string", True),
    ("score", "4.1", "float", False),
    ("score_text", "4.0", "string", False),
    ("price_micros", "8.1.0.0", "int", False),
    ("currency", "8.1.0.1", "string", False),
]

# Data safety, in the slot-2 payload.
DATA_SAFETY_PATH = "1.2.137.4"
SECURITY_PRACTICES_PATH = "1.2.137.9"
SHARING_TITLES = ("Data shared", "No data shared with third parties")
COLLECTION_TITLES = ("Data collected", "No data collected")
SECURITY_PRACTICES_TITLE = "Security practices"

# Developer links: name-style IDs follow this prefix verbatim; numeric-style
# IDs are the 'id' query parameter of this path.
DEVELOPER_NAME_PREFIX = "/store/apps/developer?id="
DEVELOPER_NUMERIC_PATH = "/store/apps/dev"

MICROS = 1_000_000.0

_GETTERS = {
    "string": J.get_string,
    "int": J.get_int,
    "float": J.get_float,
    "time": J.get_time,
    "strings": J.get_string_list,
}


def typed_fields(v: Column, fields) -> dict[str, J.Typed]:
    return {name: _GETTERS[kind](v, path, required) for name, path, kind, required in fields}


def _empty_variant_array() -> Column:
    return J.as_array(F.parse_json(F.lit("[]")))


# ---------------------------------------------------------------- fields


def extract_fields(envelopes: DataFrame) -> DataFrame:
    """A fixed set of typed fields with every failing path listed per row.

    Fields: title (required string), min_installs (integer), score (number),
    updated (required epoch seconds) and screenshots (list of strings).
    """
    fields = [
        ("title", "1.2.0.0", "string", True),
        ("min_installs", "1.2.13.1", "int", False),
        ("score", "1.2.51.0.1", "float", False),
        ("updated", "1.2.145.0.1.0", "time", True),
        ("screenshots", "1.2.78.0.#.3.2", "strings", False),
    ]
    v = F.col("payload_v")
    t = typed_fields(v, fields)
    return envelopes.select(
        "response_id", "pos", "app_id",
        *[t[name].value.alias(name) for name, *_ in fields],
        J.error_list([(path, t[name].ok) for name, path, *_ in fields]).alias("bad_paths"),
    )


def developer_id(url: Column) -> Column:
    """Developer ID from a developer link, or NULL when the link has neither known form."""
    after_prefix = F.substr(url, F.lit(len(DEVELOPER_NAME_PREFIX) + 1))
    query = F.regexp_extract(url, r"^/store/apps/dev\?([^#]*)", 1)
    raw_id = F.regexp_extract(F.concat(F.lit("&"), query), r"&id=([^&]*)", 1)
    decoded = F.try_url_decode(raw_id)
    numeric_form = url.rlike(r"^/store/apps/dev(\?[^#]*)?(#.*)?\z")
    return (
        F.when(url.startswith(DEVELOPER_NAME_PREFIX), after_prefix)
        .when(numeric_form & (F.coalesce(decoded, F.lit("")) != ""), decoded)
    )


def developer_ids(envelopes: DataFrame) -> DataFrame:
    url = J.get_string(F.col("payload_v"), DEVELOPER_URL_PATH)
    return (
        envelopes.select("response_id", "pos", url.value.alias("url"))
        .withColumn("developer_id", developer_id(F.col("url")))
        .withColumn("error", F.col("developer_id").isNull())
    )


def price_columns(v: Column) -> dict[str, Column]:
    """Major-unit prices, currency and display text, plus an error flag."""
    price = J.get_int(v, PRICE_PATH)
    original = J.get_int(v, ORIGINAL_PRICE_PATH)
    currency = J.get_string(v, CURRENCY_PATH)
    text = J.get_string(v, PRICE_TEXT_PATH)
    price_missing = J.is_missing(J.at(v, PRICE_PATH))
    return {
        "price": F.when(price_missing, F.lit(0.0)).otherwise(price.value / MICROS),
        "original_price": original.value / MICROS,
        "currency": currency.value,
        "price_text": F.when(text.ok & (F.coalesce(text.value, F.lit("")) == ""), F.lit("Free")).otherwise(text.value),
        "error": ~(price.ok & original.ok & currency.ok & text.ok),
    }


def normalize_prices(envelopes: DataFrame) -> DataFrame:
    p = price_columns(F.col("payload_v"))
    return envelopes.select(
        "response_id", "pos", "app_id", "country",
        *[p[k].alias(k) for k in ("price", "original_price", "currency", "price_text", "error")],
    )


def flag_columns(v: Column) -> dict[str, Column]:
    code = J.get_int(v, AVAILABLE_PATH, required=True)
    iap = J.get_string(v, IN_APP_PURCHASES_PATH)
    return {
        "available": code.value == 1,
        "in_app_purchases": F.coalesce(iap.value != "", F.lit(False)),
        "ad_supported": ~J.is_missing(J.at(v, AD_SUPPORTED_PATH)),
        "error": ~code.ok,
    }


def listing_flags(envelopes: DataFrame) -> DataFrame:
    f = flag_columns(F.col("payload_v"))
    return envelopes.select(
        "response_id", "pos", "app_id", "country",
        *[f[k].alias(k) for k in ("available", "in_app_purchases", "ad_supported", "error")],
    )


def rating_histogram(envelopes: DataFrame) -> DataFrame:
    v = F.col("payload_v")
    names = ["ratings", "reviews", "star_1", "star_2", "star_3", "star_4", "star_5"]
    paths = ["1.2.51.2.1", "1.2.51.3.1"] + [f"1.2.51.1.{k}.1" for k in range(1, 6)]
    counts = {n: J.get_int(v, p) for n, p in zip(names, paths)}
    score = J.get_float(v, "1.2.51.0.1")
    ok = score.ok
    cols = []
    for n, p in zip(names, paths):
        t = counts[n]
        cols.append(F.when(J.is_missing(J.at(v, p)), F.lit(0).cast("bigint")).otherwise(t.value).alias(n))
        ok = ok & t.ok
    return envelopes.select("response_id", "pos", "app_id", *cols, score.value.alias("score"), (~ok).alias("error"))


def normalize_times(envelopes: DataFrame) -> DataFrame:
    v = F.col("payload_v")
    typed = {n: J.get_epoch(v, p) for n, p in TIME_FIELDS}
    ok = F.lit(True)
    for t in typed.values():
        ok = ok & t.ok
    return envelopes.select(
        "response_id", "pos", "app_id",
        *[J.epoch_to_ntz(typed[n].value).alias(n) for n, _ in TIME_FIELDS],
        (~ok).alias("error"),
    )


def clean_strings(envelopes: DataFrame) -> DataFrame:
    v = F.col("payload_v")
    title = J.get_string(v, "1.2.0.0")
    shots = J.get_string_list(v, "1.2.78.0.#.3.2")
    return envelopes.select(
        "response_id", "pos", title.value.alias("title"), shots.value.alias("screenshots"),
        (~(title.ok & shots.ok)).alias("error"),
    )


# ----------------------------------------------------------- permissions


def _string_or_empty(x: Column) -> Column:
    return F.when(J.is_string(x), F.try_variant_get(x, "$", "string")).otherwise(F.lit(""))


def permission_pairs(v: Column) -> tuple[Column, Column]:
    """(pairs, ok): ordered ``(group, permission)`` structs from grouped and ungrouped entries."""
    value = J.at(v, PERMISSIONS_PATH)
    sections = F.when(J.is_missing(value), _empty_variant_array()).otherwise(J.as_array(value))
    # A null section holds nothing; any other non-array section is itself an entry.
    entries = F.flatten(F.transform(sections, lambda s: F.when(F.is_variant_null(s), _empty_variant_array())
                                    .otherwise(F.coalesce(J.as_array(s), F.array(s)))))

    def entry_ok(e: Column) -> Column:
        n = F.size(J.as_array(e))
        return F.coalesce(n.isin(0, 2, 4), F.lit(False))

    def entry_pairs(e: Column) -> Column:
        items = J.as_array(e)
        grouped = F.transform(
            J.as_array(F.get(items, 2)),
            lambda p: F.struct(_string_or_empty(F.get(items, 0)).alias("group"),
                               _string_or_empty(F.get(J.as_array(p), 1)).alias("permission")),
        )
        return (
            F.when(F.size(items) == 4, F.coalesce(grouped, F.array().cast("array<struct<`group`:string,permission:string>>")))
            .when(F.size(items) == 2, F.array(F.struct(F.lit("Other").alias("group"), _string_or_empty(F.get(items, 1)).alias("permission"))))
            .otherwise(F.array().cast("array<struct<`group`:string,permission:string>>"))
        )

    ok = sections.isNotNull() & F.forall(entries, entry_ok)
    pairs = F.flatten(F.transform(entries, entry_pairs))
    return pairs, F.coalesce(ok, F.lit(False))


def play_permissions(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ordered (group, permission) pairs per envelope; ``keep`` names extra input columns to carry."""
    pairs, ok = permission_pairs(F.col("payload_v"))
    error_row = F.array(F.struct(F.lit(None).cast("string").alias("group"), F.lit(None).cast("string").alias("permission")))
    return (
        envelopes.select("response_id", "app_id", *keep, pairs.alias("_pairs"), ok.alias("_ok"))
        .select("response_id", "app_id", *keep, "_ok",
                F.posexplode(F.when(F.col("_ok"), F.col("_pairs")).otherwise(error_row)).alias("pos", "_p"))
        .select(
            "response_id", "app_id", *keep,
            F.when(F.col("_ok"), F.col("pos")).cast("int").alias("pos"),
            F.col("_p.group").alias("group"), F.col("_p.permission").alias("permission"),
            (~F.col("_ok")).alias("error"),
        )
    )


# ---------------------------------------------------------------- similar


def similar_items(v: Column) -> tuple[Column, Column]:
    """(items, ok): the ordered similar-app structs of a slot-1 payload; NULL list means none."""
    raw = J.at(v, SIMILAR_LIST_PATH)
    items = F.when(J.is_missing(raw), _empty_variant_array()).otherwise(J.as_array(raw))

    def item(x: Column) -> Column:
        t = {name: _GETTERS[kind](x[name], "", required) for name, _, kind, required in SIMILAR_FIELDS}
        ok = F.lit(True)
        for f in t.values():
            ok = ok & f.ok
        return F.struct(
            t["similar_id"].value.alias("app_id"), t["title"].value.alias("title"),
            t["developer"].value.alias("developer"), t["score"].value.alias("score"),
            t["score_text"].value.alias("score_text"), (t["price_micros"].value / MICROS).alias("price"),
            t["currency"].value.alias("currency"), ok.alias("ok"),
        )

    columns = ("app_id", "title", "developer", "score", "score_text", "price", "currency")
    found = F.transform(items, lambda x: F.struct(*[J.at(x, path).alias(name) for name, path, *_ in SIMILAR_FIELDS]))
    both = J.once(F.transform(found, item), lambda parsed: F.struct(
        F.transform(parsed, lambda s: F.struct(*[s[k].alias(k) for k in columns])).alias("items"),
        F.coalesce(parsed.isNotNull() & F.forall(parsed, lambda s: s["ok"]), F.lit(False)).alias("ok")))
    return both["items"], both["ok"]


def play_similar(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ordered similar apps per envelope; ``keep`` names extra input columns to carry."""
    items, ok = similar_items(F.col("payload_v"))
    null_item = F.array(F.struct(
        F.lit(None).cast("string").alias("app_id"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("developer"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("score_text"), F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("string").alias("currency"),
    ))
    return (
        envelopes.select("response_id", "app_id", *keep, items.alias("_items"), ok.alias("_ok"))
        .select("response_id", "app_id", *keep, "_ok",
                F.posexplode(F.when(F.col("_ok"), F.col("_items")).otherwise(null_item)).alias("pos", "_s"))
        .select(
            "response_id", "app_id", *keep, F.when(F.col("_ok"), F.col("pos")).cast("int").alias("pos"),
            F.col("_s.app_id").alias("similar_id"),
            *[F.col(f"_s.{k}").alias(k) for k in ("title", "developer", "score", "score_text", "price", "currency")],
            (~F.col("_ok")).alias("error"),
        )
    )


# ------------------------------------------------------------ data safety


def _str_or_blank(x: Column) -> tuple[Column, Column]:
    """JSON string -> value, JSON null -> '', anything else is an error."""
    value = F.when(F.is_variant_null(x), F.lit("")).when(J.is_string(x), F.try_variant_get(x, "$", "string"))
    return value, value.isNotNull()


def _bool_or_false(x: Column) -> tuple[Column, Column]:
    is_bool = F.coalesce(J.kind(x) == F.lit("BOOLEAN"), F.lit(False))
    value = F.when(F.is_variant_null(x), F.lit(False)).when(is_bool, F.try_variant_get(x, "$", "boolean"))
    return value, value.isNotNull()


def _data_type(d: Column) -> Column:
    a = J.as_array(d)
    name, name_ok = _str_or_blank(F.get(a, 0))
    optional, optional_ok = _bool_or_false(F.get(a, 1))
    purposes, purposes_ok = _str_or_blank(F.get(a, 2))
    ok = F.coalesce((F.size(a) == 3) & name_ok & optional_ok & purposes_ok, F.lit(False))
    return F.struct(name.alias("data_type"), optional.alias("optional"), purposes.alias("purposes"), ok.alias("ok"))


def _category(c: Column) -> Column:
    def category(a: Column, head: Column, parsed: Column) -> Column:
        name, name_ok = _str_or_blank(F.get(head, 1))
        ok = F.coalesce(
            (F.size(a) == 5) & (F.size(head) == 3) & name_ok & parsed.isNotNull() & F.forall(parsed, lambda t: t["ok"]),
            F.lit(False),
        )
        data_types = F.transform(parsed, lambda t: F.struct(t["data_type"].alias("data_type"), t["optional"].alias("optional"),
                                                             t["purposes"].alias("purposes")))
        return F.struct(name.alias("category"), data_types.alias("data_types"), ok.alias("ok"))

    def data_types(raw: Column) -> Column:
        types = F.when(F.is_variant_null(raw), _empty_variant_array()).otherwise(J.as_array(raw))
        return F.transform(types, _data_type)

    return J.once(J.as_array(c), lambda a: J.once(J.as_array(F.get(a, 0)), lambda head: J.once(
        data_types(F.get(a, 4)), lambda parsed: category(a, head, parsed))))


def _section(root: Column, path: str) -> tuple[Column, Column]:
    raw = J.at(root, path)
    cats = F.when(J.is_missing(raw), _empty_variant_array()).otherwise(J.as_array(raw))
    both = J.once(F.transform(cats, _category), lambda parsed: F.struct(
        F.transform(parsed, lambda c: F.struct(c["category"].alias("category"), c["data_types"].alias("data_types"))).alias("value"),
        F.coalesce(parsed.isNotNull() & F.forall(parsed, lambda c: c["ok"]), F.lit(False)).alias("ok")))
    return F.when(raw.isNotNull(), both["value"]), both["ok"]


def data_safety_sections(v: Column) -> dict[str, Column]:
    """Sharing and collection categories of a slot-2 payload.

    ``present`` is false when the section is absent (not an error); ``ok``
    checks the titles and the layout of every category and data type.
    """
    from appsift.functions.ids import unicode_trim

    root = J.at(v, DATA_SAFETY_PATH)
    present = ~J.is_missing(root)
    share_title = unicode_trim(_string_or_empty(J.at(root, "0.1")))
    collect_title = _string_or_empty(J.at(root, "1.1"))
    sharing, sharing_ok = _section(root, "0.0")
    collection, collection_ok = _section(root, "1.0")
    ok = share_title.isin(*SHARING_TITLES) & collect_title.isin(*COLLECTION_TITLES) & sharing_ok & collection_ok
    return {"present": present, "sharing": sharing, "collection": collection,
            "ok": F.coalesce(~present | ok, F.lit(False))}


def play_data_safety(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows per shared or collected data type per envelope; ``keep`` names extra input columns to carry."""
    ds = data_safety_sections(F.col("payload_v"))

    def rows(section: str, cats: Column) -> Column:
        return F.flatten(F.transform(F.coalesce(cats, F.array().cast("array<struct<category:string,data_types:array<struct<data_type:string,optional:boolean,purposes:string>>>>")),
                                     lambda c, ci: F.transform(c["data_types"], lambda t, ti: F.struct(
                                         F.lit(section).alias("section"), ci.alias("cat_pos"), c["category"].alias("category"),
                                         ti.alias("type_pos"), t["data_type"].alias("data_type"),
                                         t["optional"].alias("optional"), t["purposes"].alias("purposes")))))

    blank = F.array(F.struct(
        F.lit(None).cast("string").alias("section"), F.lit(None).cast("int").alias("cat_pos"),
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("type_pos"),
        F.lit(None).cast("string").alias("data_type"), F.lit(None).cast("boolean").alias("optional"),
        F.lit(None).cast("string").alias("purposes"),
    ))
    all_rows = F.concat(rows("sharing", ds["sharing"]), rows("collection", ds["collection"]))
    chosen = F.when(~ds["present"] | ~ds["ok"], blank).otherwise(all_rows)
    return (
        envelopes.select("response_id", "app_id", *keep, ds["ok"].alias("_ok"), F.explode(chosen).alias("_r"))
        .select("response_id", "app_id", "_r.*", (~F.col("_ok")).alias("error"), *keep)
    )


def security_practices(v: Column) -> tuple[Column, Column]:
    """(practices, ok).  Missing gives []; a present section needs its title; none gives NULL."""
    sp = J.at(v, SECURITY_PRACTICES_PATH)
    title_ok = F.coalesce(_string_or_empty(J.at(sp, "1")) == F.lit(SECURITY_PRACTICES_TITLE), F.lit(False))
    values = F.transform(J.map_path(sp, "2.#.1"),
                         lambda x: F.when(J.is_string(x), F.try_variant_get(x, "$", "string"))
                         .when(F.is_variant_null(x), F.lit("")).otherwise(F.to_json(x)))
    listed = F.when(F.coalesce(F.size(values), F.lit(0)) > 0, values)
    practices = F.when(sp.isNull(), F.array().cast("array<string>")).when(title_ok, listed)
    ok = sp.isNull() | title_ok
    return practices, ok


def play_security_practices(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Declared security practices per envelope; ``keep`` names extra input columns to carry."""
    practices, ok = security_practices(F.col("payload_v"))
    return envelopes.select("response_id", "app_id", practices.alias("practices"), (~ok).alias("error"), *keep)


# ------------------------------------------------------------ details record

DETAIL_COLUMNS = [
    "title", "description", "description_html", "summary", "installs", "min_installs", "max_installs",
    "score", "score_text", "ratings", "reviews", "histogram", "price", "currency", "price_text",
    "sale_end_time", "original_price", "original_price_text", "sale_text", "available", "in_app_purchases",
    "in_app_purchases_range", "size", "min_api", "target_api", "min_android_version", "developer",
    "developer_id", "developer_email", "developer_website", "developer_address", "privacy_policy",
    "genre_id", "additional_genre_ids", "teacher_approved_age", "icon", "header_image", "screenshots",
    "video", "video_image", "content_rating", "content_rating_description", "ad_supported", "released",
    "updated", "version", "recent_changes", "recent_changes_time", "permissions",
]


def details_columns(v: Column) -> tuple[dict[str, Column], Column]:
    """The 49 detail columns (description still HTML) and the list of errors."""
    t = typed_fields(v, DETAIL_FIELDS)
    pairs, perms_ok = permission_pairs(v)
    dev_id = developer_id(t["developer_url"].value)
    zero = F.lit(0).cast("bigint")
    cols = {
        "title": t["title"].value,
        "description": t["description_html"].value,
        "description_html": t["description_html"].value,
        "summary": t["summary"].value,
        "installs": t["installs"].value,
        "min_installs": t["min_installs"].value,
        "max_installs": t["max_installs"].value,
        "score": t["score"].value,
        "score_text": t["score_text"].value,
        "ratings": F.coalesce(t["ratings"].value, zero),
        "reviews": F.coalesce(t["reviews"].value, zero),
        "histogram": F.struct(*[F.coalesce(t[f"star_{k}"].value, zero).alias(str(k)) for k in range(1, 6)]),
        "price": F.coalesce(t["price_micros"].value, F.lit(0.0)) / MICROS,
        "currency": t["currency"].value,
        "price_text": F.when(F.coalesce(t["price_text_raw"].value, F.lit("")) == "", F.lit("Free"))
        .otherwise(t["price_text_raw"].value),
        "sale_end_time": t["sale_end_time"].value,
        "original_price": t["original_price_micros"].value / MICROS,
        "original_price_text": t["original_price_text"].value,
        "sale_text": F.lit(None).cast("string"),
        "available": F.coalesce(t["available_code"].value == 1, F.lit(False)),
        "in_app_purchases": F.coalesce(t["in_app_purchases_range"].value != "", F.lit(False)),
        "in_app_purchases_range": t["in_app_purchases_range"].value,
        "size": F.lit(""),
        "min_api": t["min_api"].value,
        "target_api": t["target_api"].value,
        "min_android_version": t["min_android_version"].value,
        "developer": t["developer"].value,
        "developer_id": dev_id,
        **{k: t[k].value for k in ("developer_email", "developer_website", "developer_address", "privacy_policy",
                                   "genre_id", "additional_genre_ids", "teacher_approved_age", "icon", "header_image",
                                   "screenshots", "video", "video_image", "content_rating",
                                   "content_rating_description", "released", "updated", "version",
                                   "recent_changes", "recent_changes_time")},
        "ad_supported": ~J.is_missing(J.at(v, AD_SUPPORTED_PATH)),
        "permissions": F.when(F.size(pairs) > 0, pairs),
    }
    checks = [(f"{path}: invalid value", t[name].ok) for name, path, *_ in DETAIL_FIELDS]
    checks.append((f"{DEVELOPER_URL_PATH}: invalid developer link", dev_id.isNotNull()))
    checks.append((f"{PERMISSIONS_PATH}: invalid permissions", perms_ok))
    return cols, J.error_list(checks)


def play_details(envelopes: DataFrame) -> DataFrame:
    """The 49-field details record of each slot-0 envelope.

    ``status`` is ``not_found`` for an empty payload, ``error`` when any field
    fails (the fields are then NULL and ``errors`` lists the failing paths),
    else ``ok``.  The description is the text of the HTML description.
    """
    cols, errors = details_columns(F.col("payload_v"))
    empty = F.col("payload") == ""
    base = envelopes.select(
        "response_id", "pos", "app_id", "country", "language",
        F.when(empty, F.array().cast("array<string>")).otherwise(errors).alias("errors"),
        F.when(empty, F.lit("not_found")).when(F.size(errors) > 0, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        *[c.alias(n) for n, c in cols.items()],
    )
    keep = F.col("status") == "ok"
    return base.select(
        "response_id", "pos", "app_id", "country", "language", "status", "errors",
        *[F.when(keep, html_to_text(F.col("description_html")) if n == "description" else F.col(n)).alias(n)
          for n in DETAIL_COLUMNS],
    )
