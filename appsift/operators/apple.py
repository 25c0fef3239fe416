"""App Store extraction: lookup results, privacy labels and request settlement.

An Apple attempt is a pair of captured responses sharing a ``request_id``:
a lookup (``{resultCount, results}``) and a privacy call (``{data}``) for
the same up-to-100 requested IDs.  Bodies are parsed once, map-side, into
narrow per-response summaries; copies of a response are then collapsed on
those summaries, so the large lookup bodies never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions import json as J
from appsift.functions.ids import SIGNED_INT_PATTERN, parse_int64

# Lookup result keys -> record columns, with the value kind of each.
LOOKUP_KEYS = [
    ("app_id", "trackId", "bigint"),
    ("bundle_id", "bundleId", "string"),
    ("title", "trackName", "string"),
    ("url", "trackViewUrl", "string"),
    ("description", "description", "string"),
    ("genres", "genres", "array<string>"),
    ("primary_genre", "primaryGenreName", "string"),
    ("primary_genre_id", "primaryGenreId", "bigint"),
    ("content_rating", "contentAdvisoryRating", "string"),
    ("content_advisories", "advisories", "array<string>"),
    ("languages", "languageCodesISO2A", "array<string>"),
    ("required_os_version", "minimumOsVersion", "string"),
    ("released", "releaseDate", "timestamp"),
    ("updated", "currentVersionReleaseDate", "timestamp"),
    ("release_notes", "releaseNotes", "string"),
    ("version", "version", "string"),
    ("price", "price", "double"),
    ("currency", "currency", "string"),
    ("developer_id", "artistId", "bigint"),
    ("developer", "artistName", "string"),
    ("developer_url", "artistViewUrl", "string"),
    ("developer_website", "sellerUrl", "string"),
    ("score", "averageUserRating", "double"),
    ("reviews", "userRatingCount", "bigint"),
    ("current_version_score", "averageUserRatingForCurrentVersion", "double"),
    ("current_version_reviews", "userRatingCountForCurrentVersion", "bigint"),
    ("screenshots", "screenshotUrls", "array<string>"),
    ("ipad_screenshots", "ipadScreenshotUrls", "array<string>"),
    ("appletv_screenshots", "appletvScreenshotUrls", "array<string>"),
    ("supported_devices", "supportedDevices", "array<string>"),
]
# Absent values that stay NULL; other absent scalars become '' or 0.
NULLABLE_WHEN_ABSENT = {"released", "updated", "current_version_score"}
ICON_KEYS = ("artworkUrl512", "artworkUrl100", "artworkUrl60")

APPLE_KINDS = ("apple_lookup", "apple_privacy")


def _key(x: Column, key: str) -> Column:
    return F.variant_get(x, f"$.{key}", "variant")


def _quoted_ok(x: Column) -> Column:
    """A JSON string holding a signed base-10 int64."""
    text = F.try_variant_get(x, "$", "string")
    return F.coalesce(J.is_string(x) & parse_int64(text).isNotNull(), F.lit(False))


def _as_text(x: Column) -> Column:
    return F.when(J.is_string(x), F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))


def quoted_values(body_v: Column, kind: Column, size_first: Column | None = None) -> Column:
    """Every quoted number of a body, in document order, as ``array<variant>``.

    Lookup: each result's ``genreIds`` items, then its ``fileSizeBytes`` (the
    other way round where ``size_first``, which has one item for each result).
    Privacy: each ``data[].id``.
    """
    results = _variant_list(_key(body_v, "results"))

    def of_result(r: Column, i: Column) -> Column:
        genres = _variant_list(_key(r, "genreIds"))
        size = F.filter(F.array(_key(r, "fileSizeBytes")), lambda x: x.isNotNull())
        in_order = F.concat(genres, size)
        return in_order if size_first is None else F.when(F.get(size_first, i), F.concat(size, genres)).otherwise(in_order)

    per_result = F.transform(results, of_result)
    data = _variant_list(_key(body_v, "data"))
    ids = F.filter(F.transform(data, lambda d: _key(d, "id")), lambda x: x.isNotNull())
    return F.when(kind == "apple_lookup", F.flatten(per_result)).otherwise(ids)


def apple_bodies(responses: DataFrame, kinds: tuple[str, ...] = APPLE_KINDS,
                 columns: tuple[str, ...] = ()) -> DataFrame:
    """Apple API responses with status 200 and a valid JSON body (not yet de-duplicated).

    Adds ``body_v`` (the parsed body) and ``quoted_ok`` (every quoted number
    of the body is a valid int64).
    """
    df = (
        responses.filter(F.col("kind").isin(*kinds) & (F.col("http_status") == 200))
        .select("response_id", "kind", "body", *columns)
        .withColumn("body_v", J.parse_strict(F.col("body")))
        .filter(F.col("body_v").isNotNull())
        .drop("body")
    )
    return df.withColumn("quoted_ok", F.forall(quoted_values(F.col("body_v"), F.col("kind")), _quoted_ok))


def quoted_numbers(responses: DataFrame) -> DataFrame:
    """Per response: how many quoted integers it holds and which are malformed."""
    # Parsed objects do not keep the order of their keys; the body's text does.
    keys = F.regexp_extract_all("body", F.lit(r'(?<!\\)"(fileSizeBytes|genreIds)"\s*:'), 1)
    df = apple_bodies(responses.withColumn("keys", keys), columns=("keys",))
    df = df.withColumn("held", F.transform(_variant_list(_key(F.col("body_v"), "results")), lambda r: F.struct(
        _key(r, "fileSizeBytes").isNotNull().alias("fileSizeBytes"), _key(r, "genreIds").isNotNull().alias("genreIds"))))

    def place(key: str, i: Column) -> Column:
        """Where among ``keys`` the result's own one is: after those of the earlier results."""
        places = F.filter(F.transform("keys", lambda k, at: F.when(k == key, at)), lambda at: at.isNotNull())
        return F.get(places, F.size(F.filter(F.slice("held", F.lit(1), i), lambda h: h[key])))

    size_first = F.transform("held", lambda h, i: place("fileSizeBytes", i) < place("genreIds", i))
    # Only malformed values are listed, so only their bodies need the order.
    df = df.withColumn("size_first", F.when(~F.col("quoted_ok"), size_first))
    values = quoted_values(F.col("body_v"), F.col("kind"), F.col("size_first"))
    bad = F.transform(F.filter(values, lambda x: ~_quoted_ok(x)), _as_text)
    return (
        df.select("response_id", "kind", F.size(values).cast("bigint").alias("n_quoted"), bad.alias("bad_values"))
        .withColumn("ok", F.size("bad_values") == 0)
        .dropDuplicates(["response_id"])
    )


def _result_items(df: DataFrame) -> DataFrame:
    """One row per lookup result with its 0-based position ``pos`` and Variant ``item``."""
    return df.select("*", F.posexplode(J.as_array(_key(F.col("body_v"), "results"))).alias("pos", "item")).drop("body_v")


def _lookup_column(item: Column, name: str, key: str, kind: str) -> Column:
    x = _key(item, key)
    if kind == "timestamp":
        value = F.try_to_timestamp(F.try_variant_get(x, "$", "string"))
    else:
        value = F.try_variant_get(x, "$", kind)
    if name in NULLABLE_WHEN_ABSENT or kind.startswith("array"):
        return value
    default = {"string": F.lit(""), "bigint": F.lit(0).cast("bigint"), "double": F.lit(0.0)}[kind]
    return F.coalesce(value, default)


def best_icon_expr(item: Column) -> Column:
    """The first present, non-empty artwork URL of sizes 512, 100 and 60, else ''."""
    urls = [F.try_variant_get(_key(item, k), "$", "string") for k in ICON_KEYS]
    return F.coalesce(*[F.nullif(u, F.lit("")) for u in urls], F.lit(""))


def _genre_ids(item: Column) -> Column:
    raw = J.as_array(_key(item, "genreIds"))
    return F.coalesce(F.transform(raw, lambda x: parse_int64(F.try_variant_get(x, "$", "string"))),
                      F.array().cast("array<bigint>"))


def _size(item: Column) -> Column:
    return F.coalesce(parse_int64(F.try_variant_get(_key(item, "fileSizeBytes"), "$", "string")), F.lit(0).cast("bigint"))


def lookup_records(lookups: DataFrame) -> DataFrame:
    """Typed detail records of lookup results (``apple_bodies`` rows of kind apple_lookup).

    Responses holding a malformed quoted number give no rows.
    """
    items = _result_items(lookups.filter(F.col("quoted_ok")))
    item = F.col("item")
    cols = {name: _lookup_column(item, name, key, kind) for name, key, kind in LOOKUP_KEYS}
    cols["icon"] = best_icon_expr(item)
    cols["genre_ids"] = _genre_ids(item)
    cols["size"] = _size(item)
    keep = [c for c in items.columns if c not in ("item", "quoted_ok")]
    return items.select(*keep, *[c.alias(n) for n, c in cols.items()])


def apple_details(responses: DataFrame) -> DataFrame:
    recs = lookup_records(apple_bodies(responses, kinds=("apple_lookup",)))
    return recs.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "app_id", "title", "bundle_id", "icon", "genre_ids",
        "size", "price", "currency", "released", "current_version_score", "reviews", "languages",
    ).dropDuplicates(["response_id", "pos"])


def best_icon(responses: DataFrame) -> DataFrame:
    items = _result_items(apple_bodies(responses, kinds=("apple_lookup",)))
    return items.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(_key(F.col("item"), "trackId"), "$", "bigint").alias("app_id"),
        best_icon_expr(F.col("item")).alias("icon"),
    ).dropDuplicates(["response_id", "pos"])


def last_result_per_app(responses: DataFrame) -> DataFrame:
    """Where an app repeats within one lookup response, the position of its last result."""
    items = _result_items(apple_bodies(responses, kinds=("apple_lookup",)))
    per_item = items.select(
        "response_id", "pos", F.try_variant_get(_key(F.col("item"), "trackId"), "$", "bigint").alias("app_id"),
    ).dropDuplicates(["response_id", "pos"])
    return (
        per_item.filter(F.col("app_id").isNotNull())
        .groupBy("response_id", "app_id")
        .agg(F.max("pos").cast("int").alias("pos"), F.count("*").cast("int").alias("occurrences"))
    )


#: What a stored document holds of a lookup result, in order.
DOCUMENT_COLUMNS = ["app_id", *[n for n, *_ in LOOKUP_KEYS if n != "app_id"], "icon", "genre_ids", "size"]

# ---------------------------------------------------------------- privacy

_EMPTY = "[]"


def _variant_list(x: Column) -> Column:
    return F.coalesce(J.as_array(x), J.as_array(F.parse_json(F.lit(_EMPTY))))


def _identifier(x: Column) -> Column:
    return F.try_variant_get(_key(x, "identifier"), "$", "string")


def privacy_items(privacy: DataFrame) -> DataFrame:
    """One row per item of a privacy response: its app, its place ``pos`` and its label list as JSON."""
    items = privacy.filter(F.col("quoted_ok")).select(
        "*", F.posexplode(J.as_array(_key(F.col("body_v"), "data"))).alias("pos", "item")).drop("body_v")
    labels = F.variant_get(F.col("item"), "$.attributes.privacyDetails.privacyTypes", "variant")
    return items.withColumn("app_id", parse_int64(F.try_variant_get(_key(F.col("item"), "id"), "$", "string"))).withColumn(
        "labels_json", F.to_json(labels)).drop("item", "quoted_ok")


def privacy_entries(privacy: DataFrame) -> DataFrame:
    """Per (response, app): the app's label list, last item of a repeated ID winning."""
    return (
        privacy_items(privacy).groupBy("response_id", "app_id")
        .agg(F.max_by(F.struct("labels_json"), "pos").alias("_last"))
        .select("response_id", "app_id", F.col("_last.labels_json").alias("labels_json"))
    )


def _null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def labels_struct(labels_json: Column) -> Column:
    """The snake-case label tree; empty label, purpose and category lists become NULL."""
    labels = _variant_list(F.parse_json(labels_json))

    def category(c: Column) -> Column:
        types = J.as_array(_key(c, "dataTypes"))
        return F.struct(_identifier(c).alias("identifier"),
                        F.transform(types, lambda t: F.try_variant_get(t, "$", "string")).alias("data_types"))

    def categories(x: Column) -> Column:
        return _null_if_empty(F.transform(_variant_list(_key(x, "dataCategories")), category))

    def purpose(p: Column) -> Column:
        return F.struct(_identifier(p).alias("identifier"), categories(p).alias("data_categories"))

    def label(lb: Column) -> Column:
        return F.struct(_identifier(lb).alias("identifier"), categories(lb).alias("data_categories"),
                        _null_if_empty(F.transform(_variant_list(_key(lb, "purposes")), purpose)).alias("purposes"))

    return _null_if_empty(F.transform(labels, label))


def apple_privacy_labels(responses: DataFrame) -> DataFrame:
    """One row per label, purpose, category and data type of each app's privacy labels."""
    entries = privacy_entries(apple_bodies(responses, kinds=("apple_privacy",)))
    tree = labels_struct(F.col("labels_json"))

    null_type = F.array(F.struct(F.lit(None).cast("int").alias("type_pos"), F.lit(None).cast("string").alias("data_type")))

    def type_rows(cat: Column) -> Column:
        types = cat["data_types"]
        rows = F.transform(types, lambda t, i: F.struct(i.alias("type_pos"), t.alias("data_type")))
        return F.when(F.coalesce(F.size(types), F.lit(0)) > 0, rows).otherwise(null_type)

    def cat_rows(cats: Column, purpose_pos: Column, purpose: Column) -> Column:
        rows = F.flatten(F.transform(cats, lambda c, ci: F.transform(type_rows(c), lambda t: F.struct(
            purpose_pos.alias("purpose_pos"), purpose.alias("purpose"), ci.alias("cat_pos"),
            c["identifier"].alias("category"), t["type_pos"].alias("type_pos"), t["data_type"].alias("data_type")))))
        return rows

    def empty_cat(purpose_pos: Column, purpose: Column) -> Column:
        return F.array(F.struct(purpose_pos.alias("purpose_pos"), purpose.alias("purpose"),
                                F.lit(None).cast("int").alias("cat_pos"), F.lit(None).cast("string").alias("category"),
                                F.lit(None).cast("int").alias("type_pos"), F.lit(None).cast("string").alias("data_type")))

    def label_rows(lb: Column, li: Column) -> Column:
        no_purpose = (F.lit(None).cast("int"), F.lit(None).cast("string"))
        own = F.coalesce(cat_rows(lb["data_categories"], *no_purpose), F.array().cast(_ROW_TYPE))
        under = F.coalesce(F.flatten(F.transform(lb["purposes"], lambda p, pi: F.when(
            F.coalesce(F.size(p["data_categories"]), F.lit(0)) > 0,
            cat_rows(p["data_categories"], pi, p["identifier"])).otherwise(empty_cat(pi, p["identifier"])))),
            F.array().cast(_ROW_TYPE))
        rows = F.concat(own, under)
        rows = F.when(F.size(rows) > 0, rows).otherwise(empty_cat(*no_purpose))
        return F.transform(rows, lambda r: F.struct(li.alias("label_pos"), lb["identifier"].alias("label"), r.alias("r")))

    no_label = F.array(F.struct(F.lit(None).cast("int").alias("label_pos"), F.lit(None).cast("string").alias("label"),
                                F.get(empty_cat(F.lit(None).cast("int"), F.lit(None).cast("string")), 0).alias("r")))
    all_rows = F.when(tree.isNotNull(), F.flatten(F.transform(tree, label_rows))).otherwise(no_label)
    return (
        entries.filter(F.col("app_id").isNotNull())
        .select("response_id", "app_id", F.explode(all_rows).alias("_x"))
        .select("response_id", "app_id", F.col("_x.label_pos").alias("label_pos"), F.col("_x.label").alias("label"),
                F.col("_x.r.purpose_pos").alias("purpose_pos"), F.col("_x.r.purpose").alias("purpose"),
                F.col("_x.r.cat_pos").alias("cat_pos"), F.col("_x.r.category").alias("category"),
                F.col("_x.r.type_pos").alias("type_pos"), F.col("_x.r.data_type").alias("data_type"))
    )


_ROW_TYPE = ("array<struct<purpose_pos:int,purpose:string,cat_pos:int,category:string,"
             "type_pos:int,data_type:string>>")


# ------------------------------------------------------------ settlement


def response_summaries(responses: DataFrame) -> DataFrame:
    """One narrow row per distinct Apple API response (see ``summarize_responses``).

    Bodies are summarised before copies are collapsed, so only the narrow
    summaries are shuffled.
    """
    return summarize_responses(responses).dropDuplicates(["response_id"])


def summarize_responses(responses: DataFrame) -> DataFrame:
    """A narrow row per Apple API response row.

    ``good`` means status 200, valid JSON and every quoted number valid;
    ``found`` lists the distinct app IDs the body answers for (lookup
    ``trackId`` values or privacy ``data[].id`` values).
    """
    cols = ("request_id", "app_ids", "fetched_at", "http_status")
    base = responses.filter(F.col("kind").isin(*APPLE_KINDS)).select("response_id", "kind", "body", *cols)
    body_v = J.parse_strict(F.col("body"))
    df = base.withColumn("body_v", F.when(F.col("http_status") == 200, body_v)).drop("body")
    lookup_ids = F.transform(J.as_array(_key(F.col("body_v"), "results")),
                             lambda r: F.try_variant_get(_key(r, "trackId"), "$", "bigint"))
    privacy_ids = F.transform(J.as_array(_key(F.col("body_v"), "data")),
                              lambda d: parse_int64(F.try_variant_get(_key(d, "id"), "$", "string")))
    ids = F.coalesce(F.when(F.col("kind") == "apple_lookup", lookup_ids).otherwise(privacy_ids),
                     F.array().cast("array<bigint>"))  # a body without its list answers for no app
    found = F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
    good = F.coalesce(
        (F.col("http_status") == 200) & F.col("body_v").isNotNull()
        & F.forall(quoted_values(F.col("body_v"), F.col("kind")), _quoted_ok),
        F.lit(False),
    )
    requested = F.array_distinct(F.filter(F.transform("app_ids", lambda s: parse_int64(s)), lambda x: x.isNotNull()))
    return (
        df.select("response_id", "kind", "request_id", "fetched_at", "http_status",
                  requested.alias("requested"), found.alias("found"), good.alias("good"))
    )


def request_pairs(responses: DataFrame) -> DataFrame:
    """Lookup and privacy summaries joined per ``request_id``; ``good`` when both halves are."""
    return pairs_from_summaries(response_summaries(responses))


def pairs_from_summaries(summaries: DataFrame) -> DataFrame:
    """``request_pairs`` over already computed response summaries."""
    s = summaries.filter(F.col("request_id").isNotNull())
    lk = s.filter(F.col("kind") == "apple_lookup").select(
        "request_id", F.col("response_id").alias("lookup_id"), F.col("fetched_at").alias("lookup_fetched_at"),
        "requested", F.col("found").alias("lookup_found"), F.col("good").alias("lookup_good"))
    pv = s.filter(F.col("kind") == "apple_privacy").select(
        "request_id", F.col("response_id").alias("privacy_id"), F.col("found").alias("privacy_found"),
        F.col("good").alias("privacy_good"), F.col("requested").alias("privacy_requested"))
    # Either half names the requested IDs, so a request missing one half still lists them.
    return lk.join(pv, "request_id", "full_outer").withColumn(
        "good", F.coalesce(F.col("lookup_good") & F.col("privacy_good"), F.lit(False))).withColumn(
        "requested", F.coalesce(F.col("requested"), F.col("privacy_requested"))).drop("privacy_requested")


def request_outcomes(pairs: DataFrame) -> DataFrame:
    """Per good request and distinct requested ID: scraped, or not found and where it was missing."""
    rows = pairs.filter("good").select(
        "request_id", "lookup_id", "lookup_fetched_at", "lookup_found", "privacy_found",
        F.explode("requested").alias("app_id"))
    in_lookup = F.array_contains("lookup_found", F.col("app_id"))
    in_privacy = F.array_contains("privacy_found", F.col("app_id"))
    return rows.select(
        "request_id", "app_id", "lookup_id", "lookup_fetched_at",
        F.when(in_lookup & in_privacy, F.lit("scraped")).otherwise(F.lit("not_found")).alias("outcome"),
        F.when(~in_lookup & ~in_privacy, F.lit("both")).when(~in_lookup, F.lit("lookup"))
        .when(~in_privacy, F.lit("privacy")).alias("missing_from"),
    )


def assemble_apple_apps(responses: DataFrame) -> DataFrame:
    return request_outcomes(request_pairs(responses)).filter(F.col("outcome") == "scraped").select("request_id", "app_id")


def apple_not_found(responses: DataFrame) -> DataFrame:
    return request_outcomes(request_pairs(responses)).filter(F.col("outcome") == "not_found").select(
        "request_id", "app_id", "missing_from")
