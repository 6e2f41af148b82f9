from flowwarden.jobs.event_log import append_events, read_event_log
from flowwarden.operators import service
from flowwarden.sources.tables import TABLE_SCHEMAS
from flowwarden.streaming.counters import RequestCounters
from tests.builders import ParquetFeed, at, run_with_crash, table
from tests.compare import assert_same_rows, collect_tuples

REQUESTS_SCHEMA = TABLE_SCHEMAS["api_requests"]


def test_append_events_is_incremental_and_idempotent(spark, tmp_path):
    requests = [
        (1, None, None, (None, None, None)),
        (2, at(2), None, None),
        (3, at(3), None, ("", " padded ", "é")),
        (4, at(4), None, ("login", None, "x" * 100_000)),
    ]
    log_path, existing_files = tmp_path / "events", {}
    for batch in (requests[1:2], requests[:3] * 2, requests[2:], requests):
        append_events(table(spark, batch, REQUESTS_SCHEMA), str(log_path))
        assert all(
            file.read_bytes() == content for file, content in existing_files.items()
        )
        existing_files = {
            file: file.read_bytes() for file in log_path.glob("*.parquet")
        }
    assert_same_rows(
        read_event_log(spark, str(log_path)),
        [
            (1, "generic_event", "unknown", "No message", None),
            (3, "", " padded ", "é", at(3)),
            (4, "login", "unknown", "x" * 100_000, at(4)),
        ],
    )


def test_latest_events_break_ties_by_id_and_sort_null_timestamps_last(spark):
    timestamps = {1: at(5), 2: at(5), 3: at(1), 4: None, 5: None}
    requests = [
        (request_id, ts, None, ("a", "b", "c")) for request_id, ts in timestamps.items()
    ] * 3
    latest_df = service.get_latest_events(
        service.extract_posted_events(table(spark, requests, REQUESTS_SCHEMA)), n=4
    )
    assert_same_rows(
        latest_df.select("position", "id"), enumerate([2, 1, 3, 5], start=1)
    )


def test_each_request_is_counted_exactly_once_across_restarts(spark, tmp_path):
    initial_counters = [("root", 2**32, at(100)), ("Root", 7, None), ("data", 1, None)]
    requests = [
        (1, at(1), "root"),
        (2, at(2), "data"),
        (3, None, "new"),
        (4, at(4), None),
    ]
    requests = [(*request, None) for request in [*requests, (5, at(0), "data")]]

    def make_job() -> RequestCounters:
        initial_df = table(spark, initial_counters, service.COUNTER_SCHEMA)
        return RequestCounters(spark, str(tmp_path / "job"), initial_df)

    feed = ParquetFeed(spark, tmp_path / "feed", REQUESTS_SCHEMA)
    counters_df = run_with_crash(
        make_job, feed, [requests[:2] * 2, requests[1:4], requests[::-1]]
    )
    assert collect_tuples(service.list_counters(counters_df)) == [
        ("Root", 7, None, 1),
        ("data", 3, at(2), 2),
        ("new", 1, None, 3),
        ("requests", 0, None, 4),
        ("root", 2**32 + 1, at(100), 5),
    ]
