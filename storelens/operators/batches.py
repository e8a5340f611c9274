"""What each collection batch brought in: landed and parsed responses, and collected titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.sources import landed

c = F.col


def batch_yield(details: DataFrame, reviews: DataFrame, tried: DataFrame) -> DataFrame:
    """Per ``batch_id`` found in any of the tables: distinct landed and parsed responses, and collected titles.

    Each response or title first becomes one row per batch, so repeated rows change nothing.  Rows
    without a batch form a group of their own.
    """
    found = (
        landed.detail_outcomes(details).select("batch_id", F.lit("details").alias("kind"), c("response_id").alias("id"),
                                               (c("outcome") == "parsed").alias("good"))
        .unionByName(reviews.select("batch_id", F.lit("reviews").alias("kind"), c("response_id").alias("id"),
                                    landed.is_review_summary("body").alias("good")))
        .unionByName(tried.select("batch_id", F.lit("tried").alias("kind"), c("app_id").alias("id"),
                                  F.coalesce(c("outcome") == "collected", F.lit(False)).alias("good"))))
    once = found.groupBy("batch_id", "kind", "id").agg(F.max("good").alias("good"))

    def count(kind: str, only_good: bool = False) -> Column:
        counted = (c("kind") == kind) & c("id").isNotNull()
        return F.count_if(counted & c("good") if only_good else counted)

    return once.groupBy("batch_id").agg(
        count("details").alias("landed_details"), count("details", only_good=True).alias("parsed_details"),
        count("reviews").alias("landed_reviews"), count("reviews", only_good=True).alias("parsed_reviews"),
        count("tried", only_good=True).alias("collected"))


BATCH_YIELD_SQL = f"""WITH {landed.DETAILS_CTE}, {landed.REVIEWS_CTE},
d AS (SELECT batch_id, count(DISTINCT response_id) AS landed_details, count(DISTINCT response_id)
    FILTER (response_id IN (SELECT response_id FROM details)) AS parsed_details FROM detail_responses GROUP BY 1),
r AS (SELECT batch_id, count(DISTINCT response_id) AS landed_reviews, count(DISTINCT response_id)
    FILTER (response_id IN (SELECT response_id FROM reviews)) AS parsed_reviews FROM review_responses GROUP BY 1),
t AS (SELECT batch_id, count(DISTINCT app_id) FILTER (outcome = 'collected') AS collected FROM tried_ids GROUP BY 1),
b AS (SELECT batch_id FROM d UNION SELECT batch_id FROM r UNION SELECT batch_id FROM t)
SELECT b.batch_id, coalesce(landed_details, 0) AS landed_details, coalesce(parsed_details, 0) AS parsed_details,
  coalesce(landed_reviews, 0) AS landed_reviews, coalesce(parsed_reviews, 0) AS parsed_reviews,
  coalesce(collected, 0) AS collected
FROM b LEFT JOIN d ON b.batch_id IS NOT DISTINCT FROM d.batch_id
LEFT JOIN r ON b.batch_id IS NOT DISTINCT FROM r.batch_id LEFT JOIN t ON b.batch_id IS NOT DISTINCT FROM t.batch_id"""
