"""Merging the re-scrape feed, batch and streaming, including late and redelivered events.

All feed rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from duoscore.plans.study import reviews_per_year, reviews_per_year_from, scores_over_time, scores_over_time_from
from duoscore.sources.paths import fresh_dir
from duoscore.streaming import feed_streams as fs
from duoscore.streaming.sinks import batch_folder, last_batch_id, read_stream_table
from fixtures import feed_rows

T0 = dt.datetime(2024, 5, 1, 10, 15)


def ev(sid, hours, link, **cols):
    return {"scrape_id": sid, "scraped_at": T0 + dt.timedelta(hours=hours), "link": link, **cols}


# Arrival order: file 1, then file 2, then file 3.
FILE_1 = [
    ev(1, 0, "/a", name="A", release_date=dt.date(2020, 1, 1), metascore=50, user_score=5.0, user_reviews_count=10),
    ev(2, 1, "/b", name="B", release_date=dt.date(2020, 6, 1), metascore=90, user_score=9.0, user_reviews_count=3),
]
FILE_2 = [
    # Newer snapshot of /a moves it to 2021 with new scores.
    ev(3, 5, "/a", name="A", release_date=dt.date(2021, 1, 1), metascore=70, user_score=float("nan"), user_reviews_count=30),
    # Redelivery of event 2.
    ev(2, 1, "/b", name="B", release_date=dt.date(2020, 6, 1), metascore=90, user_score=9.0, user_reviews_count=3),
]
FILE_3 = [
    # Late event for /a, older than event 3: must not replace it.
    ev(4, 2, "/a", name="A", release_date=dt.date(2019, 1, 1), metascore=10, user_score=1.0, user_reviews_count=99),
    ev(5, 3, "/c", name="C", release_date=None, metascore=None, user_score=None, user_reviews_count=None),
]
ALL = FILE_1 + FILE_2 + FILE_3


def _land(spark, folder, rows):
    feed_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run_to_end(start, spark, landing, table, checkpoint):
    q = start(fs.read_feed_stream(spark, landing, max_files_per_trigger=1), table, checkpoint)
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture()
def landed(spark):
    """Two landing folders: one receives all files before the run, one receives them in two steps."""
    return fresh_dir(spark, "landing-all"), fresh_dir(spark, "landing-steps")


@pytest.mark.parametrize(
    "start,read",
    [
        (fs.start_latest_snapshots, fs.read_latest_snapshots),
        (fs.start_yearly_results, fs.read_yearly_results),
        (fs.start_hourly_counts, fs.read_hourly_counts),
    ],
)
def test_stream_restart_gives_the_uninterrupted_result(spark, landed, start, read):
    all_at_once, in_steps = landed
    for rows in (FILE_1, FILE_2, FILE_3):
        _land(spark, all_at_once, rows)
    table_a, ckpt_a = fresh_dir(spark, "t"), fresh_dir(spark, "c")
    _run_to_end(start, spark, all_at_once, table_a, ckpt_a)

    table_b, ckpt_b = fresh_dir(spark, "t"), fresh_dir(spark, "c")
    _land(spark, in_steps, FILE_1)
    _land(spark, in_steps, FILE_2)
    _run_to_end(start, spark, in_steps, table_b, ckpt_b)  # stops after what has arrived
    _land(spark, in_steps, FILE_3)
    _run_to_end(start, spark, in_steps, table_b, ckpt_b)  # resumes from saved progress
    _run_to_end(start, spark, in_steps, table_b, ckpt_b)  # nothing new: no change

    a = sorted(map(repr, read(spark, table_a).collect()))
    b = sorted(map(repr, read(spark, table_b).collect()))
    assert a == b


def test_yearly_stream_retracts_replaced_snapshots(spark):
    landing, table, ckpt = fresh_dir(spark, "l"), fresh_dir(spark, "t"), fresh_dir(spark, "c")
    for rows in (FILE_1, FILE_2, FILE_3):
        _land(spark, landing, rows)
    _run_to_end(fs.start_yearly_results, spark, landing, table, ckpt)
    current_rows = fs.read_yearly_results(spark, table)
    scores = {r.year: (r.avg_metascore, r.avg_user_score) for r in scores_over_time_from(current_rows).collect()}
    assert set(scores) == {2020, 2021}  # /a left 2020 for 2021; the late 2019 event never applied
    assert scores[2020] == (90.0, 9.0)
    assert scores[2021][0] == 70.0 and math.isnan(scores[2021][1])
    reviews = {r.year: (r.user_reviews, r.critic_reviews) for r in reviews_per_year_from(current_rows).collect()}
    assert reviews == {2020: (3, None), 2021: (30, None)}


def test_a_replayed_batch_changes_nothing_whatever_was_written_of_it(spark):
    """Made-up interruption: the last batch's snapshots are there, its yearly changes are not."""
    landing, table, ckpt = fresh_dir(spark, "l"), fresh_dir(spark, "t"), fresh_dir(spark, "c")
    for rows in (FILE_1, FILE_2):
        _land(spark, landing, rows)
    _run_to_end(fs.start_yearly_results, spark, landing, table, ckpt)
    want = sorted(map(repr, fs.read_yearly_results(spark, table).collect()))
    snapshots, changes = fs.yearly_tables(table)
    again = fresh_dir(spark, "t")
    for source, target in zip((snapshots, changes), fs.yearly_tables(again)):
        rows = read_stream_table(spark, source, fs.YEARLY_SCHEMA if source == snapshots else fs.CHANGES_SCHEMA)
        last = last_batch_id(spark, changes, fs.CHANGES_SCHEMA)
        for i in range(last + (source == snapshots)):
            rows.where(F.col("batch_id") == i).drop("batch_id").write.parquet(batch_folder(target, i))
    _run_to_end(fs.start_yearly_results, spark, landing, again, fresh_dir(spark, "c"))  # replays all batches
    assert sorted(map(repr, fs.read_yearly_results(spark, again).collect())) == want


def test_hourly_counts_put_late_events_in_their_own_hour(spark):
    landing, table, ckpt = fresh_dir(spark, "l"), fresh_dir(spark, "t"), fresh_dir(spark, "c")
    for rows in (FILE_1, FILE_2, FILE_3):
        _land(spark, landing, rows)
    _run_to_end(fs.start_hourly_counts, spark, landing, table, ckpt)
    got = [(r.hour_start.hour, r.num_events, r.num_links) for r in fs.read_hourly_counts(spark, table).collect()]
    assert got == [(10, 1, 1), (11, 1, 1), (12, 1, 1), (13, 1, 1), (15, 1, 1)]


def test_reading_a_stream_table_before_any_batch_is_empty(spark):
    missing = fresh_dir(spark, "never-written")
    assert fs.read_latest_snapshots(spark, missing).count() == 0
    assert fs.read_hourly_counts(spark, missing).count() == 0
    assert scores_over_time_from(fs.read_yearly_results(spark, missing)).count() == 0


def test_state_partitions_apply_to_the_query_only(spark):
    landing, table, ckpt = fresh_dir(spark, "l"), fresh_dir(spark, "t"), fresh_dir(spark, "c")
    _land(spark, landing, FILE_1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = fs.start_latest_snapshots(fs.read_feed_stream(spark, landing), table, ckpt, state_partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert fs.read_latest_snapshots(spark, table).count() == 2


@pytest.mark.parametrize(
    "start,read,compact_fn",
    [
        (fs.start_latest_snapshots, fs.read_latest_snapshots, fs.compact_latest_snapshots),
        (fs.start_yearly_results, fs.read_yearly_results, fs.compact_yearly_results),
        (fs.start_hourly_counts, fs.read_hourly_counts, fs.compact_hourly_counts),
    ],
)
def test_compaction_keeps_the_result_and_later_batches_still_count(spark, start, read, compact_fn):
    from compare import normalized

    plain_landing, plain_table, plain_ckpt = fresh_dir(spark, "l"), fresh_dir(spark, "t"), fresh_dir(spark, "c")
    for rows in (FILE_1, FILE_2, FILE_3):
        _land(spark, plain_landing, rows)
    _run_to_end(start, spark, plain_landing, plain_table, plain_ckpt)

    landing, table, ckpt = fresh_dir(spark, "l"), fresh_dir(spark, "t"), fresh_dir(spark, "c")
    assert compact_fn(spark, table) is None  # nothing written yet
    _land(spark, landing, FILE_1)
    _land(spark, landing, FILE_2)
    _run_to_end(start, spark, landing, table, ckpt)
    first = compact_fn(spark, table)
    assert first is not None
    _land(spark, landing, FILE_3)
    _run_to_end(start, spark, landing, table, ckpt)
    assert compact_fn(spark, table) >= first
    assert compact_fn(spark, table) >= first  # compacting again without new batches changes nothing

    def rows(t):
        return sorted(normalized([tuple(r) for r in read(spark, t).collect()]), key=repr)

    assert rows(table) == rows(plain_table)


event = st.fixed_dictionaries(
    {
        "link": st.sampled_from(["/a", "/b", "/c", "/d"]),
        "hours": st.integers(0, 30),
        "year": st.sampled_from([None, 2019, 2020, 2021]),
        "metascore": st.one_of(st.none(), st.integers(0, 100)),
        "user_score": st.one_of(st.none(), st.just(float("nan")), st.integers(0, 40).map(lambda x: x / 4)),
        "reviews": st.one_of(st.none(), st.integers(0, 50)),
    }
)
