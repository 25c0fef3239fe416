"""Questions across the stored records: bad links, privacy by genre, developers in both stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.functions.ids import is_valid_play_id
from appsift.sources.documents import PRIVACY_LABEL, similar_ids
from appsift.sources.tables import read_table


def _earliest(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Each app's first stored record; of those stored at the same time, the smallest."""
    docs = read_table(spark, tables_dir, table)
    return docs.groupBy("app_id").agg(F.min(F.struct("scraped_when", "data")).alias("_d")).select("app_id", "_d.data")


def rejected_similar_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-list entries whose ID the Play store cannot have, by the app that lists them."""
    docs = read_table(spark, tables_dir, "play_documents")
    entries = docs.select("app_id", F.explode(similar_ids(F.col("data"))).alias("similar_id"))
    return entries.filter(~is_valid_play_id(F.col("similar_id"))).groupBy("app_id", "similar_id").agg(
        F.count("*").alias("n_entries"))


def apple_privacy_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many apps of each genre declare each category of data under each privacy label.

    The row with a null category counts all apps with the label.
    """
    record = F.from_json("data", f"primary_genre string, privacy_nutrition_labels array<{PRIVACY_LABEL}>")
    apps = _earliest(spark, tables_dir, "apple_documents").select(record.alias("r")).select(
        F.coalesce("r.primary_genre", F.lit("")).alias("genre"), F.col("r.privacy_nutrition_labels").alias("labels"))

    def names(categories: Column) -> Column:
        return F.coalesce(F.transform(categories, lambda c: c.identifier), F.array().cast("array<string>"))

    def declared(label: Column) -> Column:
        by_purpose = F.coalesce(F.flatten(F.transform(label.purposes, lambda p: names(p.data_categories))), F.array().cast("array<string>"))
        named = F.filter(F.concat(names(label.data_categories), by_purpose), lambda c: c.isNotNull())
        return F.transform(F.concat(F.array(F.lit(None).cast("string")), named),
                           lambda c: F.struct(label.identifier.alias("label"), c.alias("category")))

    labelled = F.filter("labels", lambda x: x.identifier.isNotNull())
    pairs = apps.select("genre", F.explode(F.array_distinct(F.flatten(F.transform(labelled, declared)))).alias("p"))
    counts = pairs.groupBy("genre", "p.label", "p.category").agg(F.count("*").alias("n_apps"))
    totals = apps.groupBy("genre").agg(F.count("*").alias("_all"))
    return counts.join(totals, "genre").select("genre", "label", "category", "n_apps", (F.col("n_apps") / F.col("_all")).alias("share"))


def cross_store_developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Developers with apps in both stores, and the titles they offer in both; case and extra white space do not count."""
    def plain(name: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))

    def apps(table: str) -> DataFrame:
        record = F.from_json("data", "developer string, title string")
        return _earliest(spark, tables_dir, table).select(record.alias("r")).select(
            plain(F.col("r.developer")).alias("developer"), plain(F.col("r.title")).alias("title")).filter("developer <> ''")

    play, apple = apps("play_documents"), apps("apple_documents")
    both = play.groupBy("developer").agg(F.count("*").alias("play_apps")).join(
        apple.groupBy("developer").agg(F.count("*").alias("apple_apps")), "developer")
    shared = play.filter("title <> ''").distinct().join(apple.distinct(), ["developer", "title"])
    shared = shared.groupBy("developer").agg(F.sort_array(F.collect_list("title")).alias("shared_titles"))
    return both.join(shared, "developer", "left").withColumn(
        "shared_titles", F.coalesce("shared_titles", F.array().cast("array<string>")))


# What the jobs return, stated in DuckDB SQL.

REJECTED_SIMILAR_IDS_SQL = r"""
WITH s AS (SELECT app_id, unnest(json_extract(data, '$.similar[*].app_id')) ->> '$' AS similar_id FROM play_documents)
SELECT app_id, similar_id, count(*) AS n_entries FROM s
WHERE similar_id IS NOT NULL AND NOT regexp_full_match(lower(similar_id), '[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)+')
GROUP BY ALL
"""

APPLE_PRIVACY_BY_GENRE_SQL = """
WITH d AS (SELECT app_id, arg_min(data, {'w': scraped_when, 'd': data}) AS data FROM apple_documents GROUP BY app_id),
g AS (SELECT app_id, coalesce(data ->> '$.primary_genre', '') AS genre, data FROM d),
l AS (SELECT app_id, genre, unnest(json_extract(data, '$.privacy_nutrition_labels[*]')) AS x FROM g),
c AS (SELECT app_id, genre, x ->> '$.identifier' AS label,
             unnest(json_extract_string(x, '$.data_categories[*].identifier')
                    || json_extract_string(x, '$.purposes[*].data_categories[*].identifier')) AS category FROM l),
p AS (SELECT DISTINCT * FROM c WHERE category IS NOT NULL
      UNION SELECT app_id, genre, x ->> '$.identifier', NULL FROM l),
t AS (SELECT genre, count(*) AS n FROM g GROUP BY genre)
SELECT genre, label, category, count(*) AS n_apps, count(*) / any_value(n) AS share
FROM p JOIN t USING (genre) WHERE label IS NOT NULL GROUP BY genre, label, category
"""

CROSS_STORE_DEVELOPERS_SQL = r"""
WITH a AS (
  SELECT 'play' AS store, arg_min(data, {'w': scraped_when, 'd': data}) AS data FROM play_documents GROUP BY app_id
  UNION ALL
  SELECT 'apple', arg_min(data, {'w': scraped_when, 'd': data}) FROM apple_documents GROUP BY app_id),
n AS (SELECT store, trim(regexp_replace(lower(data ->> '$.developer'), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS developer,
             trim(regexp_replace(lower(data ->> '$.title'), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS title FROM a),
t AS (SELECT developer, title FROM n WHERE title <> '' GROUP BY ALL HAVING count(DISTINCT store) = 2)
SELECT developer, count(*) FILTER (store = 'play') AS play_apps, count(*) FILTER (store = 'apple') AS apple_apps,
       coalesce((SELECT list(title ORDER BY title) FROM t WHERE t.developer = n.developer), CAST([] AS VARCHAR[])) AS shared_titles
FROM n WHERE developer <> '' GROUP BY developer HAVING count(DISTINCT store) = 2
"""
