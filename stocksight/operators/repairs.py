"""Repair of misspelt ids by the most similar id of a master table.

Two ids that differ by k edits become equal once at most k characters are deleted from each. So
every id is indexed under what is left of it after deletions, and ids that share an entry
are candidates, confirmed by their edit distance. Unknown ids with a match at a short distance leave
the search before the next one, whose index is larger.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.sources.sinks import kept

FARTHEST = 2
ID = ["kind", "id"]


def comparable(id_: Column) -> Column:
    """An id without the case of A-Z and without blanks and tabs at its ends."""
    return F.translate(F.btrim(id_, F.lit(" \t")), ascii_uppercase, ascii_lowercase)


def _with_deletions(texts: Column) -> Column:
    """The texts, and each text without any one of its characters."""

    def shorter(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def _entries(ids: DataFrame, deletions: int) -> DataFrame:
    """``ids`` once for every text that is left of ``form`` after up to so many deletions."""
    texts = F.array("form")
    for _ in range(deletions):
        texts = _with_deletions(texts)
    return ids.withColumn("entry", F.explode(texts))


def master_ids(products: DataFrame, districts: DataFrame) -> DataFrame:
    """kind and id of every product and district, each once."""
    both = products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id")).unionByName(
        districts.select(F.lit("district").alias("kind"), F.col("district_id").alias("id"))
    )
    return both.where("id IS NOT NULL").distinct()


def unknown_ids(fact: DataFrame, masters: DataFrame) -> DataFrame:
    """kind, id and n_rows of the fact's ids that equal none of ``masters``."""
    named = F.array(
        F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("id")),
        F.struct(F.lit("district").alias("kind"), F.col("district_id").alias("id")),
    )
    counts = fact.select(F.inline(named)).where("id IS NOT NULL").groupBy(*ID).agg(F.count("*").alias("n_rows"))
    return counts.join(masters, ID, "left_anti")


def match_unknown_ids(fact: DataFrame, products: DataFrame, districts: DataFrame, farthest: int = FARTHEST) -> DataFrame:
    """The nearest master ids of every unknown id in ``fact``.

    Returns kind ('product' or 'district'), unknown_id, n_rows, distance (in single-character edits, NULL above
    ``farthest``), n_candidates at that distance, and repaired_id, which is NULL unless there is just one. An id of n characters
    takes up to n ** ``farthest`` index entries; master ids whose length is far from that of every unknown id take none.
    """
    masters = kept(master_ids(products, districts), "master-ids")
    unknown = kept(unknown_ids(fact, masters), "unknown-ids")
    form = comparable(F.col("id"))
    known = masters.withColumn("form", form)
    left = unknown.select(*ID, form.alias("form"))
    found = []
    for distance in range(farthest + 1):
        near = F.explode(F.sequence(F.length("form") - distance, F.length("form") + distance)).alias("length")
        lengths = left.select("kind", near).distinct()
        within = known.withColumn("length", F.length("form")).join(lengths, ["kind", "length"], "left_semi").drop("length")
        candidates = _entries(within, distance).select("kind", "entry", F.col("id").alias("master"), F.col("form").alias("master_form"))
        pairs = _entries(left, distance).join(candidates, ["kind", "entry"])
        matches = pairs.where(F.levenshtein("form", "master_form", distance) == distance).select(*ID, "master").distinct()
        best = matches.groupBy(*ID).agg(F.count("*").alias("n_candidates"), F.min("master").alias("master"))
        best = kept(best.withColumn("distance", F.lit(distance)), "nearest-ids")
        found.append(best)
        left = left.join(best, ID, "left_anti")
    nearest = reduce(DataFrame.unionByName, found)
    return unknown.join(nearest, ID, "left").select(
        "kind",
        F.col("id").alias("unknown_id"),
        "n_rows",
        "distance",
        F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("n_candidates") == 1, F.col("master")).alias("repaired_id"),
    )


def repaired_fact(fact: DataFrame, matches: DataFrame) -> DataFrame:
    """``fact`` with repaired ids in place of unknown ones; all else stays, repeated rows included.

    ``matches`` should be a written table: Spark then sees its size and broadcasts it if that is small.
    """
    for kind in ("product", "district"):
        column = f"{kind}_id"
        repairs = matches.where((F.col("kind") == kind) & F.col("repaired_id").isNotNull())
        repairs = repairs.select(F.col("unknown_id").alias(column), "repaired_id")
        joined = fact.join(repairs, column, "left")
        fact = joined.withColumn(column, F.coalesce("repaired_id", column)).select(*fact.columns)
    return fact


ID_REPAIRS_SQL = """
WITH masters AS (
  SELECT 'product' AS kind, product_id AS id FROM products UNION SELECT 'district', district_id FROM districts),
named AS (
  SELECT 'product' AS kind, product_id AS id FROM consumption_monthly
  UNION ALL SELECT 'district', district_id FROM consumption_monthly),
unknown AS (
  SELECT kind, id, count(*) AS n_rows FROM named ANTI JOIN masters USING (kind, id) WHERE id IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT u.kind, u.id, m.id AS master,
         levenshtein(lower(trim(u.id, ' ' || chr(9))), lower(trim(m.id, ' ' || chr(9)))) AS distance
  FROM unknown u JOIN masters m ON m.kind = u.kind),
best AS (
  SELECT kind, id, min(distance) AS distance, count(*) AS n_candidates, min(master) AS master
  FROM (SELECT *, min(distance) OVER (PARTITION BY kind, id) AS least FROM pairs WHERE distance <= 2)
  WHERE distance = least GROUP BY kind, id)
SELECT kind, id AS unknown_id, n_rows, CAST(distance AS INTEGER) AS distance, coalesce(n_candidates, 0) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN master END AS repaired_id
FROM unknown LEFT JOIN best USING (kind, id)"""
