"""Streaming jobs across several micro-batches, stops, crashes and restarts."""

import os
import time
from collections import Counter
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fairstream.functions.hashing import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairstream.plans import streams
from fairstream.plans import streams_sql as sql
from fairstream.sources import batch_table
from fairstream.sources.batch_table import BatchTable
from fairstream.sources.centers import read_centers
from fairstream.sources.filesystem import get_shared_folder
from fairstream.sources.sketch_tables import load_sketches, read_spec
from fairstream.sources.streams import (
    stream_item_files,
    stream_item_socket,
    stream_parquet,
)
from fairstream.sources.tables import SCHEMAS, read_table
from fairstream.streaming.counts import (
    DistinctGrowth,
    DistinctItems,
    ItemCounts,
    MessageCounts,
    WordCounts,
)
from fairstream.streaming.fairness import FairnessMonitor, FairRefresh
from fairstream.streaming.ingest import ItemIngest, PointScoring
from fairstream.streaming.sketches import ApproxDistinct, FeedSketches, FrequentItems
from fairstream.streaming.threshold import (
    AdmittedItems,
    BatchLog,
    DistinctSummary,
    HeavyHitters,
    compute_percent_thresholds,
    build_uniform_thresholds,
)
from fairstream.streaming.top_items import RunningTopItems, WindowedTopItems
from tests.odd_tables import START_TIME
from tests.support import (
    assert_frequent_items,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    write_parquet,
)
from tests.test_sketches import SPEC


class MicroBatchSource:
    """A folder in which each delivery becomes one micro-batch."""

    def __init__(self, spark, folder: Path, table: str = "stream_lines"):
        self.folder = folder / "inbox"
        self.schema = SCHEMAS[table]
        self.count = 0
        self.folder.mkdir()
        self.stream = stream_parquet(
            spark, str(self.folder), self.schema, maxFilesPerTrigger=1
        )

    def deliver(self, rows) -> None:
        self.count += 1
        path = self.folder / f"{self.count}.parquet"
        write_parquet(path, rows, self.schema)
        os.utime(path, (time.time() + self.count,) * 2)

    def deliver_items(self, minute: int, items, feed: str = "f") -> None:
        self.deliver(
            (0, feed, START_TIME + timedelta(minutes=minute), None, str(x))
            for x in items
        )


class Case(NamedTuple):
    """A job, its result, the SQL that it must equal, and the column that input must follow."""

    job: type
    settings: tuple
    result: Callable
    sql: str
    ordered_by: str | None = None
    table: str = "stream_lines"


def grid(job):
    return job.grid().toDF("feed", "row_no", "cell_no", "counter")


def coordinates(job):
    return job.history().selectExpr(
        "load_date",
        "cluster_no",
        "posexplode(center) AS (dim, coord)",
        "phi_before",
        "phi_after",
    )


def spec(spark, folder):
    return read_spec(spark, folder, "main", 5, 64)


def limits(spark, folder):
    return compute_percent_thresholds(read_table(spark, folder, "stream_lines"), 60)


def centers(name):
    return lambda spark, folder: read_centers(spark, folder, name)


TIME, POINTS = "batch_time", "labelled_points"
WINDOWS = (10, "10 minutes", "5 minutes")
CASES = [
    Case(ItemIngest, (), ItemIngest.items, sql.READ_ITEM_STREAM),
    Case(ItemCounts, (), ItemCounts.counts, sql.STREAM_ITEM_COUNTS),
    Case(DistinctItems, (), DistinctItems.items, sql.STREAM_DISTINCT_ITEMS),
    Case(MessageCounts, (), MessageCounts.counts, sql.STREAM_REDELIVERY_COUNTS),
    Case(FeedSketches, (spec, [COUNT_MIN]), grid, sql.STREAM_COUNT_MIN),
    Case(FeedSketches, (spec, [COUNT_SKETCH]), grid, sql.STREAM_COUNT_SKETCH),
    Case(
        WindowedTopItems,
        WINDOWS,
        WindowedTopItems.lists,
        sql.STREAM_WINDOWED_HEAVY_HITTERS,
    ),
    Case(DistinctGrowth, (), DistinctGrowth.growth, sql.STREAM_DISTINCT_GROWTH),
    Case(
        RunningTopItems,
        (10,),
        RunningTopItems.history,
        sql.STREAM_RUNNING_HEAVY_HITTERS,
        TIME,
    ),
    Case(BatchLog, (limits,), BatchLog.batch_sizes, sql.STREAM_BATCH_SIZES, TIME),
    Case(AdmittedItems, (limits,), AdmittedItems.progress, sql.STREAM_THRESHOLD, TIME),
    Case(
        DistinctSummary,
        (limits,),
        DistinctSummary.summary,
        sql.STREAM_DISTINCT_SUMMARY,
        TIME,
    ),
    Case(
        HeavyHitters,
        (limits, spec, 10),
        HeavyHitters.summary,
        sql.STREAM_HEAVY_HITTERS,
        TIME,
    ),
    Case(WordCounts, (), WordCounts.words, sql.STREAM_WORD_COUNT, table="text_lines"),
    Case(
        PointScoring,
        (centers("map_4"),),
        PointScoring.assignments,
        sql.STREAM_ASSIGN_POINTS,
        table="point_lines",
    ),
    Case(
        FairnessMonitor,
        (centers("layout_12"),),
        FairnessMonitor.results,
        sql.STREAM_FAIRNESS_MONITOR,
        table=POINTS,
    ),
    Case(
        FairRefresh,
        (centers("start_4"),),
        coordinates,
        sql.STREAM_FAIR_REFRESH,
        ordered_by="load_date",
        table=POINTS,
    ),
]


def split_into_thirds(folder: str, case: Case) -> list[list[tuple]]:
    """A table cut in three, through the middle of batches; in time order if the job needs that."""
    table = pq.read_table(f"{folder}/{case.table}.parquet")
    records = (table.sort_by(case.ordered_by) if case.ordered_by else table).to_pylist()
    return [
        [tuple(record.values()) for record in part]
        for part in np.array_split(records, 3)
    ]


def inject_crash_after_save(monkeypatch, batch_no: int) -> None:
    """Make a job die as soon as the first of its tables has saved this batch."""
    add = BatchTable.add

    def add_then_crash(table, number, rows):
        saved = add(table, number, rows)
        if number == batch_no:
            monkeypatch.setattr(BatchTable, "add", add)
            raise RuntimeError("power cut")
        return saved

    monkeypatch.setattr(BatchTable, "add", add_then_crash)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_a_stop_and_a_crash_change_nothing(spark, odd_dir, tmp_path, monkeypatch, case):
    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    settings = [
        value(spark, odd_dir) if callable(value) else value for value in case.settings
    ]
    inbox, (first, *rest) = MicroBatchSource(
        spark, tmp_path, case.table
    ), split_into_thirds(odd_dir, case)

    def restarted():
        return case.job(spark, f"{tmp_path}/job", *settings)

    inbox.deliver(first)
    restarted().run(inbox.stream)
    for rows in rest:
        inbox.deliver(rows)
    inject_crash_after_save(monkeypatch, batch_no=1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        restarted().run(inbox.stream)
    restarted().run(inbox.stream)
    assert_matches_sql(case.result(restarted()), case.sql, odd_dir)


def test_the_batch_that_reaches_the_threshold_counts_in_full(
    spark, tmp_path, either_join
):
    inbox = MicroBatchSource(spark, tmp_path)
    for minute, items in enumerate(
        [[1, 1, 2, 3], [1, 2, 2, 4], [3, 5, 1, 8192], [9, 9, 9, 9]]
    ):
        inbox.deliver_items(minute, items)
    job = HeavyHitters(
        spark, f"{tmp_path}/job", build_uniform_thresholds(spark, ["f"], 10), SPEC, k=2
    )
    job.run(inbox.stream, interval="10 milliseconds", timeout=300)
    assert job.finished
    assert not spark.streams.active
    assert_rows_equal(job.summary(), [("f", 12, 6, 2, 1 / 4, 11 / 24)])
    assert_rows_equal(job.listing(), [("f", 1, 1, 4, 6), ("f", 2, 2, 3, 3)])


def test_nothing_is_admitted_after_an_exactly_met_threshold(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    for minute, items, finished in [
        (0, [1], False),
        (1, [2, "x", 3], False),
        (2, [4], True),
    ]:
        inbox.deliver_items(minute, items)
        job = AdmittedItems(
            spark, f"{tmp_path}/job", build_uniform_thresholds(spark, ["f"], 3)
        )
        assert job.run(inbox.stream).finished == finished
    assert_rows_equal(job.items().select("item"), [(1,), (2,), (3,)])


def test_a_finished_job_does_not_wait_for_more_input_after_a_restart(spark, tmp_path):
    (tmp_path / "items.txt").write_text("1\n2\n")
    stream = stream_item_files(spark, f"{tmp_path}/items.txt", feed="f")
    BatchLog(spark, f"{tmp_path}/job", 2).run(stream)
    assert (
        BatchLog(spark, f"{tmp_path}/job", 2)
        .run(stream, "1 second", timeout=10)
        .finished
    )


@pytest.mark.parametrize("restarts", [False, True])
def test_late_feeds_and_batches_in_pieces_count_in_full(spark, tmp_path, restarts):
    inbox = MicroBatchSource(spark, tmp_path)
    announced = []

    def run():
        job = DistinctSummary(spark, f"{tmp_path}/job", 3)
        job.on_admitted = lambda row: announced.append((row.feed, row.n))
        return job.run(inbox.stream)

    below = [(0, [1], "f"), (0, [2], "f")]
    at_threshold = [(1, [3, 4], "f"), (1, [5, 6], "f")]
    for delivery in [*below, *at_threshold, (2, [7], "f"), (0, [8], "g")]:
        inbox.deliver_items(*delivery)
        if restarts:
            run()
    job = run()
    assert_rows_equal(job.summary(), [("f", 6, 6, 6), ("g", 1, 1, 8)])
    assert_rows_equal(
        job.batch_sizes().drop("batch_time"), [("f", 2, 2), ("f", 4, 6), ("g", 1, 1)]
    )
    assert announced == [("f", 1), ("f", 1), ("f", 2), ("f", 2), ("g", 1)]


def test_feeds_without_a_threshold_are_counted_as_ignored(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    inbox.deliver_items(0, [1, 2], feed="other")
    job = BatchLog(
        spark, f"{tmp_path}/job", build_uniform_thresholds(spark, ["f"], 1)
    ).run(inbox.stream)
    assert_rows_equal(job.ignored(), [("other", START_TIME, 2)])
    assert not job.finished
    with pytest.raises(ValueError, match="other settings"):
        BatchLog(spark, f"{tmp_path}/job", build_uniform_thresholds(spark, ["f"], 3))


@pytest.mark.parametrize(
    ("minutes", "micro_batches"), [([0, 1, 1, 2], 4), ([1, 0, 1, 2], 1)]
)
def test_a_large_table_is_taken_in_pieces_if_its_files_are_in_order(
    spark, tmp_path, monkeypatch, minutes, micro_batches
):
    inbox = MicroBatchSource(spark, tmp_path)
    absorb = BatchLog.absorb
    seen = []
    for minute in minutes:
        inbox.deliver_items(minute, [1, 2])
    (tmp_path / "stream_lines.parquet").symlink_to(inbox.folder)
    monkeypatch.setattr(streams, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(BatchLog, "absorb", lambda *call: seen.append(absorb(*call)))
    sizes = streams.stream_batch_sizes(spark, str(tmp_path))
    assert_rows_equal(sizes.select("n", "running_total"), [(2, 2), (4, 6)])
    assert len(seen) == micro_batches


def test_running_lists_by_hand(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    batches = [[1, 1, 2], [3], [4, 4], [2, 2], [5]]
    inbox.deliver(
        (0, "f", START_TIME + timedelta(minutes=minute), None, str(item))
        for minute, items in enumerate(batches)
        for item in items
    )
    inbox.deliver_items(0, [9], feed="g")
    inbox.deliver_items(4, [5, 5])
    history = RunningTopItems(spark, f"{tmp_path}/job", 2).run(inbox.stream).history()
    lists = [
        [(1, 2, 1), (2, 1, 2)],
        [(1, 2, 1), (2, 1, 2), (3, 1, 2)],
        [(1, 2, 1), (4, 2, 1)],
        [(2, 3, 1), (1, 2, 2), (4, 2, 2)],
        [(2, 3, 1), (5, 3, 1)],
    ]
    expected = [
        ("f", START_TIME + timedelta(minutes=minute), *entry)
        for minute, entries in enumerate(lists)
        for entry in entries
    ]
    assert_rows_equal(history, [*expected, ("g", START_TIME, 9, 1, 1)])


def test_late_rows_revise_their_windows_by_hand(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    noon = datetime(2024, 1, 1, 12)
    for sent in [[(1, 7), (2, 7), (3, 8), (6, 8), (99, 9)], [(4, 8), (0, 8)]]:
        inbox.deliver(
            (0, "f", START_TIME, noon + timedelta(minutes=m), str(item))
            for m, item in sent
        )
    job = WindowedTopItems(spark, f"{tmp_path}/job", 1, "10 minutes", "5 minutes").run(
        inbox.stream
    )
    winners = [(-5, 8, 3), (0, 8, 4), (5, 8, 1), (90, 9, 1), (95, 9, 1)]
    assert_rows_equal(
        job.lists(),
        [("f", noon + timedelta(minutes=m), *top, 1) for m, *top in winners],
    )


def test_sketches_and_scratch_files_stop_growing(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    shared = Path(urlparse(get_shared_folder(spark)).path)
    for minute in range(9):
        inbox.deliver_items(minute, [minute])
    before = set(shared.glob("*/*"))
    job = HeavyHitters(spark, f"{tmp_path}/job", 100, SPEC, 2).run(inbox.stream)
    assert set(shared.glob("*/*")) <= before
    assert len(list(tmp_path.glob("job/sketches/*"))) <= 2 * batch_table.BOUNDED_FAN_IN
    assert job.listing().where("cm_estimate >= freq").count() == 9


def test_a_timeout_ends_a_stream_that_stays_short(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    inbox.deliver_items(0, [4, 4, -9])
    DistinctSummary(spark, f"{tmp_path}/job", 100).run(inbox.stream)
    job = DistinctSummary(spark, f"{tmp_path}/job", 100).run(
        inbox.stream, "1 second", timeout=1
    )
    assert not job.finished
    assert_rows_equal(job.summary(), [("f", 3, 2, 4)])


def test_thresholds_below_one_are_refused(spark, tmp_path):
    for threshold in (
        0,
        1.5,
        frame(spark, [("f", 0)], "feed string, threshold bigint"),
    ):
        with pytest.raises((TypeError, ValueError), match="threshold must be"):
            BatchLog(spark, str(tmp_path), threshold)


@pytest.mark.parametrize(("job", "settings"), [(BatchLog, [9]), (RunningTopItems, [2])])
def test_jobs_that_depend_on_order_refuse_an_earlier_batch(
    spark, tmp_path, job, settings
):
    inbox = MicroBatchSource(spark, tmp_path)
    inbox.deliver_items(5, [1])
    inbox.deliver_items(4, [2])
    with pytest.raises(StreamingQueryException, match="must arrive in order"):
        job(spark, f"{tmp_path}/job", *settings).run(inbox.stream)


def test_a_job_does_not_resume_with_other_coefficients(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    inbox.deliver_items(0, [1])
    FeedSketches(spark, f"{tmp_path}/job", SPEC).run(inbox.stream)
    with pytest.raises(ValueError, match="other settings"):
        FeedSketches(spark, f"{tmp_path}/job", SketchSpec.draw(2, 4, seed=0))


def test_rejected_lines_are_quarantined_as_they_came(spark, tmp_path):
    # The malformed lines are made up for the test.
    (tmp_path / "items.txt").write_text("+7\n 7.0\n\n")
    job = ItemIngest(spark, f"{tmp_path}/job")
    job.run(stream_item_files(spark, f"{tmp_path}/items.txt", feed="f"))
    assert_rows_equal(job.items().select("feed", "item"), [("f", 7)])
    assert_rows_equal(job.quarantine().select("line"), [(" 7.0",), ("",)])


def test_ingest_reads_a_micro_batch_once(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    inbox.deliver_items(0, [1, "x", 3])
    query = ItemIngest(spark, f"{tmp_path}/job").start(inbox.stream)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_scoring_sets_bad_lines_aside_and_resumes_after_an_empty_delivery(
    spark, tmp_path
):
    # The malformed line is made up for the test.
    inbox = MicroBatchSource(spark, tmp_path, "point_lines")
    folder = f"{tmp_path}/job"
    for rows in ([], [(1, "f", "3,4,A"), (2, "f", "3,4,5,A")], []):
        inbox.deliver(rows)
        job = PointScoring(spark, folder, [[0, 0]]).run(inbox.stream)
    assert_rows_equal(job.assignments(), [(1, "A", 0, 25.0)])
    assert_rows_equal(job.quarantine().drop("reason"), [(2, "f", "3,4,5,A")])
    with pytest.raises(ValueError, match="other settings"):
        PointScoring(spark, folder, [[1, 1]])


def test_a_replayed_batch_of_bare_lines_keeps_its_time(spark, tmp_path, monkeypatch):
    (tmp_path / "items.txt").write_text("1\n2\n2\n")
    stream = stream_item_files(spark, f"{tmp_path}/items.txt", feed="f")
    inject_crash_after_save(monkeypatch, batch_no=0)
    with pytest.raises(StreamingQueryException, match="power cut"):
        DistinctSummary(spark, f"{tmp_path}/job", 2).run(stream)
    job = DistinctSummary(spark, f"{tmp_path}/job", 2).run(stream)
    assert_rows_equal(job.summary(), [("f", 3, 2, 2)])
    stamped = job.batch_sizes().first().batch_time.replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - stamped) < timedelta(minutes=10)


def test_published_sketches_carry_their_spec(spark, tmp_path):
    inbox = MicroBatchSource(spark, tmp_path)
    inbox.deliver_items(0, [1, 2])
    job = FeedSketches(spark, f"{tmp_path}/job", SPEC).run(inbox.stream)
    saved = load_sketches(spark, [job.publish(f"{tmp_path}/published")])
    assert saved.spec == SPEC
    assert_rows_equal(saved.cells, job.cells().collect())


def test_a_delivery_in_pieces_makes_one_step_and_late_points_are_set_aside(
    spark, tmp_path
):
    inbox, (first, second) = MicroBatchSource(spark, tmp_path, POINTS), (
        date(2024, 1, d) for d in (1, 2)
    )
    deliveries = [
        (4.0, first),
        (100.0, first),
        (50.0, second),
        (7.0, first),
        (60.0, second),
    ]
    for point_id, (x, day) in enumerate(deliveries):
        inbox.deliver([(point_id, [x], "A", None, None, day)])
    job = FairRefresh(spark, f"{tmp_path}/job", [[0.0]]).run(inbox.stream)
    assert_rows_equal(
        job.history(),
        [(first, 0, [52.0], 5008.0, 2304.0), (second, 0, [55.0], 34.0, 25.0)],
    )
    assert_rows_equal(job.quarantine(), [(3, [7.0], "A", first)])


def test_fixed_size_summaries_keep_their_bounds_across_a_crash(
    spark, tmp_path, monkeypatch
):
    inbox = MicroBatchSource(spark, tmp_path)
    rng = np.random.default_rng(0)
    truth = {"long": Counter(), "short": Counter()}
    deliveries = [
        ("long", [-1] * 700 + rng.zipf(1.1, 20_000).tolist()),
        ("long", range(49_300)),
        ("short", [1, 1, 2]),
    ]
    for minute, (feed, items) in enumerate(deliveries):
        inbox.deliver_items(minute, [*items, "junk"], feed)
        truth[feed].update(items)

    def survived(job, *settings):
        inject_crash_after_save(monkeypatch, batch_no=1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, f"{tmp_path}/{job.__name__}", *settings).run(inbox.stream)
        return job(spark, f"{tmp_path}/{job.__name__}", *settings).run(inbox.stream)

    frequent = survived(FrequentItems, 0.01).frequent()
    distinct = survived(ApproxDistinct).estimates()
    for feed, counts in truth.items():
        assert_frequent_items(
            frequent.where(frequent.feed == feed).drop("feed").collect(), counts, 0.01
        )
        [row] = distinct.where(distinct.feed == feed).collect()
        assert row.n_processed == counts.total()
        assert row.distinct_estimate == pytest.approx(len(counts), rel=0.05)
        assert row.all_feeds_estimate == pytest.approx(len(truth["long"]), rel=0.05)


def test_a_socket_has_the_layout_of_the_recorded_stream(spark):
    # Defining the stream opens no connection.
    stream = stream_item_socket(spark, "items.invalid", 9999)
    assert stream.isStreaming
    assert ", ".join(map(" ".join, stream.dtypes)) == SCHEMAS["stream_lines"]
