"""One row per film from repeated listings, and which genres go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import plain_number
from tablewise.plans.movies import genre_pieces, listings

#: Of two listings of a film, the one with the larger values in this order is the better known.
BEST_KNOWN = ["vote_count", "rating", "metascore", "year", "gross", "name", "genre"]
LEAST_SHARE = 0.01  # of all films, for a rule
_MILLIONS = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)M$"


def gross_value(gross: Column) -> Column:
    """Box-office text as a number: commas don't count, and a final M means millions."""
    text = F.replace(F.trim(gross), F.lit(","), F.lit(""))
    # moving the decimal point of a decimal number keeps 8.29M from becoming 8289999.999999999
    millions = F.regexp_replace(text, "M$", "").try_cast("decimal(30,12)") * 1_000_000
    return F.when(text.rlike(_MILLIONS), millions.cast("double")).otherwise(plain_number(text))


def movies_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film once, as its best-known listing has it, with the number of its listings.

    One aggregate keeps the largest listing under a total order (NULL is smallest), so an id
    listed very many times moves as one row per task, and the order of rows is no matter.
    """
    films = listings(spark, tables_dir).groupBy("id").agg(
        F.max(F.struct(*BEST_KNOWN)).alias("best"), F.count(F.lit(1)).alias("listings")).select("id", "best.*", "listings")
    return films.select("id", "name", "rating", "metascore", "vote_count", genre_pieces().alias("genres"),
                        gross_value(F.col("gross")).alias("gross_value"), "year", "listings")


_PIECES_SQL = "list_filter(list_transform(string_split(genre, ';'), lambda p: trim(p, ' ')), lambda p: p <> '')"
CATALOGUE_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY id) AS listings, replace(trim(gross, ' '), ',', '') AS g,
                  row_number() OVER (PARTITION BY id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in BEST_KNOWN)}) AS place
           FROM movie_titles)
SELECT id, name, rating, metascore, vote_count, {_PIECES_SQL} AS genres,
       CASE WHEN regexp_full_match(g, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)M') THEN CAST(CAST(rtrim(g, 'M') AS DECIMAL(30, 8)) * 1000000 AS DOUBLE)
            WHEN regexp_full_match(g, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(g AS DOUBLE) END AS gross_value,
       year, listings
FROM r WHERE place = 1
"""


def movies_genre_rules(spark: SparkSession, tables_dir: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """Genres that appear together on films more often than by chance.

    A rule leads from one or two genres of a film to another one. Frequent sets of genres
    are found by FP-growth; shares are compared as whole numbers of films.
    """
    films = (listings(spark, tables_dir).select("id", F.explode(genre_pieces()).alias("genre"))
             .groupBy("id").agg(F.collect_set("genre").alias("items")))
    total = films.count()
    # a little below the wanted share, so that rounding loses no set; the exact test follows
    found = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9)).fit(films.select("items")).freqItemsets
    sets = found.where(F.size("items") <= 3).select(F.array_sort("items").alias("items"), F.col("freq").alias("films"))
    rules = (sets.where((F.size("items") > 1) & (F.col("films") >= F.lit(least_share) * F.lit(total)))
             .select("items", "films", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    given = sets.select(F.col("items").alias("antecedent"), F.col("films").alias("given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("films").alias("having"))
    return (rules.join(given, "antecedent").join(single, "consequent")
            .where(F.col("films") * F.lit(total) > F.col("given") * F.col("having"))
            .select("antecedent", "consequent", "films", (F.col("films") / F.col("given")).alias("confidence"),
                    (F.col("films") / F.col("given") / (F.col("having") / F.lit(total))).alias("lift")))


GENRE_RULES_SQL = f"""
WITH p AS (SELECT DISTINCT id, unnest({_PIECES_SQL}) AS g FROM movie_titles),
n AS (SELECT count(DISTINCT id) AS total FROM p),
one AS (SELECT g, count(*) AS films FROM p GROUP BY g),
two AS (SELECT a.g AS a, b.g AS b, count(*) AS films FROM p a JOIN p b ON a.id = b.id AND a.g < b.g GROUP BY ALL),
three AS (SELECT a.g AS a, b.g AS b, c.g AS c, count(*) AS films
          FROM p a JOIN p b ON a.id = b.id AND a.g < b.g JOIN p c ON a.id = c.id AND c.g <> a.g AND c.g <> b.g GROUP BY ALL),
r AS (SELECT [x.g] AS antecedent, y.g AS consequent, two.films, x.films AS given
      FROM two JOIN one x ON x.g IN (a, b) JOIN one y ON y.g IN (a, b) AND y.g <> x.g
      UNION ALL SELECT [three.a, three.b], three.c, three.films, two.films FROM three JOIN two USING (a, b))
SELECT antecedent, consequent, r.films, r.films / given AS confidence, r.films / given / (one.films / total) AS lift
FROM r JOIN one ON consequent = g, n WHERE r.films * 100 >= total AND r.films * total > given * one.films
"""
