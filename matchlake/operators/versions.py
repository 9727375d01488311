"""Pages are fetched and matches are crawled more than once; these pick the version that counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from matchlake.operators.joins import bloom_prefilter
from matchlake.runtime import materialize, stored_meanwhile


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The greatest row of each key by ``order``. Rows that tie must be copies of each other.

    As an aggregate it is reduced before the shuffle, so a key with very many versions costs little,
    and columns that nobody uses are never read.
    """
    version = struct(*order) if len(order) > 1 else col(order[0])
    values = [
        max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*values).select(*rows.columns)


def latest_pages(pages: DataFrame) -> DataFrame:
    """The last fetch of each url. Parse the pages first, so that no html is sorted or shuffled."""
    return latest(pages, ["url"], ["fetched_at", "page_id"])


def latest_matches(documents: DataFrame) -> DataFrame:
    """The last crawl of each match. Where ``recrawled`` marks them, re-crawls win ties."""
    order = (
        ["crawled_at", "recrawled"]
        if "recrawled" in documents.columns
        else ["crawled_at"]
    )
    return latest(documents.where(col("id").isNotNull()), ["id"], order)


def materialize_latest_matches(documents: DataFrame) -> DataFrame:
    """``latest_matches`` worked out once, for jobs that read it several times.

    The ids alone tell which matches have a single dated crawl, and those need no sort and no aggregation.
    """
    named = documents.dropna(subset="id")
    key = col("id")
    crawls = named.groupBy("id").agg(
        ((count("*") == 1) & (count("crawled_at") == 1)).alias("single")
    )
    with stored_meanwhile(crawls.where("NOT single").select("id")) as contested:
        settled = bloom_prefilter(named, key, contested, "left_anti")
        return materialize(
            settled.unionByName(latest_matches(bloom_prefilter(named, key, contested)))
        )


def mark_as_first_crawls(documents: DataFrame) -> DataFrame:
    """Mark documents as coming from a week's regular crawl."""
    return documents.withColumn("recrawled", lit(False))


def mark_as_recrawls(documents: DataFrame) -> DataFrame:
    """Mark documents as coming from a further crawl of their week."""
    return documents.withColumn("recrawled", lit(True))
