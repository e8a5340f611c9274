"""The collector's work list: which titles to fetch next, in which order, and how many fit into a request window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.star import dense_ranks

c = F.col

#: Why a title is fetched, the most urgent first.
REASONS = ["new", "retry", "refresh"]
#: A title takes a request for its details and one for its reviews.
REQUESTS_PER_TITLE = 2


def plan_collection(pending: DataFrame, catalog: DataFrame, tried: DataFrame, responses: DataFrame, quota: int = 200) -> DataFrame:
    """Every title to fetch, once, with its ``reason``, ``position`` and the request window it belongs to.

    ``pending`` has the ids never stored nor tried (``appid``).  A title is tried again if its last try failed; of
    several at the same time, all must have.  Within a reason, titles never fetched come first, then those whose
    last response is the oldest.  Both requests of a title are in one window of at most ``quota`` requests.
    """
    if quota < REQUESTS_PER_TITLE:
        raise ValueError(f"a title takes {REQUESTS_PER_TITLE} requests, so a quota of {quota} fits none")
    last_try = tried.groupBy("app_id").agg(F.max(F.struct("tried_at", (c("outcome") != "failed").alias("passed"))).alias("last"))
    failed = last_try.where(~c("last.passed")).select("app_id").join(catalog.select("app_id"), "app_id", "left_anti")
    wanted = [pending.select(c("appid").alias("app_id")), failed, catalog.select("app_id")]
    ids = wanted[0].withColumn("urgency", F.lit(0))
    for urgency, more in enumerate(wanted[1:], 1):
        ids = ids.unionByName(more.withColumn("urgency", F.lit(urgency)))

    fetched = responses.groupBy("app_id").agg(F.max("fetched_at").alias("fetched_at"))
    # Nulls come first, so titles without a response do.
    in_order = ids.join(fetched, "app_id", "left").select(F.lit(0).alias("all"), F.struct("urgency", "fetched_at", "app_id").alias("title"))
    return dense_ranks(in_order, "all", "title").select(
        "title.app_id", F.element_at(F.array(*map(F.lit, REASONS)), c("title.urgency") + 1).alias("reason"), c("rank").alias("position"),
        (F.floor((c("rank") - 1) / (quota // REQUESTS_PER_TITLE)) + 1).alias("window_no"))
