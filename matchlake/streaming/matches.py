"""Streaming jobs that maintain tables from incoming match documents."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.incremental import NewestWeeks, live_player_totals, live_standings
from matchlake.operators import facts
from matchlake.operators.versions import mark_as_first_crawls, mark_as_recrawls
from matchlake.streaming.feed import StreamingContext


def stream_event_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append goals, assists and cards from incoming documents, skipping redelivered ones.

    Rows are deduplicated against the target table, so the stream is stateless and writes are idempotent.
    """
    context = StreamingContext(spark, "event_facts", data_dir, out_dir, interval)
    events = facts.events(context.stream("match_docs"), "crawled_at")
    table = context.lake.seasonal_table("silver", "events", events.schema)
    dedup_keys = ("match_id", "crawled_at", "kind", "seq")
    context.for_each_batch(
        events, lambda batch_df: table.append_unseen(batch_df, dedup_keys, "crawled_at")
    )
    return table.current_rows()


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update league standings from match documents and their corrections."""
    context = StreamingContext(spark, "standings", data_dir, out_dir, interval)
    crawls = mark_as_first_crawls(context.stream("match_docs"))
    crawls = crawls.unionByName(mark_as_recrawls(context.stream("match_recrawls")))
    standings = live_standings(context.lake)
    context.for_each_batch(
        crawls.select(standings.columns), standings.apply, standings.compact
    )
    return standings.read()


def stream_player_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each player's goals, assists and cards by matching events to the stored squads."""
    context = StreamingContext(spark, "player_statistics", data_dir, out_dir, interval)
    crawls = mark_as_first_crawls(context.stream("match_docs"))
    totals = live_player_totals(
        context.lake, facts.player_info(context.inputs["players"])
    )
    context.for_each_batch(crawls.select(totals.columns), totals.apply, totals.compact)
    return totals.read()


def stream_week_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the latest crawl of each week. Crawls may span micro-batches and arrive out of order."""
    context = StreamingContext(spark, "week_replace", data_dir, out_dir, interval)
    weeks = NewestWeeks(context.lake)
    context.for_each_batch(context.stream("match_recrawls"), weeks.apply, weeks.compact)
    return weeks.summary()
