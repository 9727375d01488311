"""Loads and streams that are stopped, repeated or fed piecemeal end with the same tables."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from matchlake.plans.loads import backfill
from matchlake.sources.lake import Lake
from matchlake.sources.table import ParquetTable
from matchlake.statements import render_statement
from matchlake.streaming import feed, matches, pages
from tests.helpers import (
    assert_same_rows,
    at,
    events,
    match,
    page,
    player,
    collect_rows,
    table,
    team,
    write_tables,
)


def inject_failure_after_write(monkeypatch, number: int) -> None:
    """Make the job fail once, right after its ``number``-th table write."""
    write, writes = ParquetTable._write, count(1)

    def write_then_stop(*arguments):
        written = write(*arguments)
        if next(writes) == number:
            raise InterruptedError("stopped by the test")
        return written

    monkeypatch.setattr(ParquetTable, "_write", write_then_stop)


def write_input_tables(spark, folder, documents):
    return write_tables(
        spark,
        folder / "input",
        match_docs=documents,
        players=[player("p1", "Kato", club="Alder")],
        teams=[team("1", "Alder"), team("2", "Birch")],
        stadiums=[{"team_id": 1, "stadium": "Ground"}],
    )


MATCH_DOCS = [
    match("a"),
    match("b", "3", "4", week=2),
    match("far", "8", "9", season=2020),
]
RECRAWL_BATCHES = [
    [match("a", score="0 - 2", crawled_at=at(2), week=3, competition_id=8)],
    [
        match("a", score="5 - 5", crawled_at=at(1)),
        match("new", "3", "5", week=2, crawled_at=at(1)),
    ],
    [match(None, week=2, crawled_at=at(2)), match("b", "3", "4", "P - P", week=2)],
]
PARAMETRIZE_BATCH_ORDER = pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0, 1)])


@pytest.mark.parametrize(
    "job",
    [
        matches.stream_event_facts,
        matches.stream_standings,
        matches.stream_player_statistics,
        matches.stream_week_replace,
        pages.stream_match_tab_assembly,
        pages.stream_crawl_health,
    ],
)
def test_stream_resumes_with_later_files_and_after_a_failure(
    spark, duck, data_dir, tmp_path, monkeypatch, job
):
    def deliver_half(half: int) -> None:
        for name in ("match_docs", "match_recrawls", "match_pages"):
            rows = pq.read_table(f"{data_dir}/{name}.parquet")
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            part = rows.take(list(range(half, len(rows), 2)))
            pq.write_table(part, tmp_path / f"{name}.parquet" / f"{half}.parquet")

    def run():
        return job(spark, str(tmp_path), str(tmp_path / "out"))

    pq.write_table(
        pq.read_table(f"{data_dir}/players.parquet"), tmp_path / "players.parquet"
    )
    monkeypatch.setattr(feed, "BATCHES_PER_COMPACTION", 1)
    deliver_half(1)
    assert not run().isEmpty()
    deliver_half(0)
    inject_failure_after_write(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run()
    assert_same_rows(run(), duck.sql(render_statement(job.__name__)).fetchall())


def test_a_stream_follows_a_single_file_that_grows(spark, tmp_path):
    fetches = [page(n, "link?tab=stats", "<p>") for n in range(9)]
    for delivered in (4, 9):
        rows = table(spark, "match_pages", fetches[:delivered]).toArrow()
        pq.write_table(rows, tmp_path / "match_pages.parquet")
        health = pages.stream_crawl_health(spark, str(tmp_path), str(tmp_path / "out"))
        assert collect_rows(health, "fetches") == [(delivered,)]
