"""Reject handling for extraction. Invalid pages and items are reported instead of failing the job."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from matchlake.extraction.markup import Selector
from matchlake.extraction.selectors import IS_BLANK, Field, extract, has_match, record
from matchlake.operators.joins import skew_safe_join
from matchlake.runtime import materialize
from matchlake.schemas import SEASON_KEY


class ExtractionResult(NamedTuple):
    """Valid extracted rows, and rejects in the schema returned by ``as_rejects``."""

    rows: DataFrame
    rejects: DataFrame


def as_rejects(
    df: DataFrame, source: str, reason: Column, item: Column | None = None
) -> DataFrame:
    """Return rows with a non-null ``reason`` as rejects, with their source page and the offending ``item``."""
    return df.where(reason.isNotNull()).select(
        lit(source).alias("source"),
        "page_id",
        *SEASON_KEY,
        "url",
        reason.alias("reason"),
        lit(item).cast("string").alias("item"),
    )


def page_health(*content_selectors: Selector) -> Field:
    """Build the ``health`` field: whether a page is blank and whether it has any expected content."""
    return record(blank=IS_BLANK, has_content=has_match(*content_selectors))


def get_unhealthy_pages(pages: DataFrame, source: str) -> DataFrame:
    """Return rejects for pages that are blank or lack the expected content."""
    return as_rejects(pages, source, _page_reject_reason())


def classify_pages(
    pages: DataFrame, source: str, *content_selectors: Selector
) -> DataFrame:
    """Label each fetch with its reject ``reason``, if any. Only rejected pages keep their HTML."""
    pages = pages.select("page_id", "url", "fetched_at", "html")
    parsed_df = extract(pages, keep_html=True, health=page_health(*content_selectors))
    reason = _page_reject_reason()
    return parsed_df.select(
        lit(source).alias("source"),
        "page_id",
        "url",
        "fetched_at",
        reason.alias("reason"),
        when(reason.isNotNull(), col("html")).alias("html"),
    )


def get_rejected_pages(classified_df: DataFrame) -> DataFrame:
    """Return rejected pages, flagged as ``recovered`` if a later fetch of the same URL was valid."""
    classified_df = materialize(classified_df)
    fetch_order = struct("fetched_at", "page_id")
    valid_df = classified_df.where(col("reason").isNull())
    latest_valid_df = valid_df.groupBy("source", "url").agg(
        F.max(fetch_order).alias("last_good")
    )
    is_recovered = coalesce(col("last_good") > fetch_order, lit(False))
    rejected_df = classified_df.where(col("reason").isNotNull())
    return skew_safe_join(
        rejected_df, latest_valid_df, ["source", "url"], "left"
    ).select(
        "source", "page_id", "url", "reason", is_recovered.alias("recovered"), "html"
    )


def _page_reject_reason() -> Column:
    return when(col("health.blank"), "blank").when(
        ~col("health.has_content"), "no_content"
    )
