"""Streaming jobs that maintain tables from incoming match pages using stateful aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from matchlake.operators.crawl import hourly_health, tab_readiness
from matchlake.operators.versions import latest
from matchlake.sources.table import ParquetTable
from matchlake.streaming.feed import StreamingContext


def stream_match_tab_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the tabs fetched for each match and flag matches that are ready for extraction.

    Each micro-batch appends the updated matches; periodic compaction removes superseded rows.
    """
    context = StreamingContext(spark, "match_tab_assembly", data_dir, out_dir, interval)
    readiness = tab_readiness(context.stream("match_pages"))
    table = ParquetTable(
        spark,
        context.lake.path("bronze", "match_tabs"),
        readiness.schema,
        shard_by="link",
    )

    def get_latest_per_link(df: DataFrame) -> DataFrame:
        return latest(df, ["link"], ["fetches"])

    context.for_each_batch(
        readiness, table.append, lambda: table.rewrite(get_latest_per_link)
    )
    return get_latest_per_link(table.current_rows()).drop("fetches")


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly crawl metrics per tab: pages fetched, empty responses and data volume."""
    context = StreamingContext(spark, "crawl_health", data_dir, out_dir, interval)
    month = year("window_start") * 100 + F.month("window_start")
    hourly_metrics = hourly_health(context.stream("match_pages")).withColumn(
        "month", month
    )
    table = ParquetTable(
        spark,
        context.lake.path("gold", "crawl_health"),
        hourly_metrics.schema,
        ["month"],
    )
    keys = ("month", "window_start", "tab")
    context.for_each_batch(
        hourly_metrics,
        lambda batch_df: table.replace_groups(batch_df, batch_df.select(*keys)),
    )
    return table.current_rows().drop("month")
