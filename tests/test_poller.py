"""Tests for the poller, using stubbed endpoints that need no network access."""

import io
import json
from http.client import IncompleteRead
from unittest.mock import patch
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext

from isotherm import schemas
from isotherm.ingest import poller
from isotherm.operators import snapshots
from isotherm.sources.parts import PartFolder
from isotherm.sources.responses import read_responses
from isotherm.streaming.runner import DRAIN, TriggerPolicy
from tests.building import reading, snapshot, station, table
from tests.comparing import assert_rows, collect_records

BODY = json.dumps(
    snapshot([station("A", "Côte")], [reading("A", 31.5)]), ensure_ascii=False
)
RESPONSES_BY_URL = {
    "https://good.example/": (200, BODY),
    "https://busy.example/": (503, None),
    "http://gone.example/": (None, None),
}


@pytest.fixture
def feeds(spark):
    return table(spark, list(enumerate(RESPONSES_BY_URL)), schemas.FEED_SCHEMA)


@pytest.fixture
def landing(spark, tmp_path):
    return PartFolder(spark, str(tmp_path / "landing"), schemas.RESPONSE_SCHEMA)


def test_each_feed_is_written_once_despite_task_retry(spark, feeds, landing, tmp_path):
    def fail_on_first_attempt(url):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")
        return RESPONSES_BY_URL[url]

    poller.run_poller(
        feeds, landing, str(tmp_path / "progress"), DRAIN, fail_on_first_attempt
    )
    responses_df = read_responses(spark, landing.path)
    verdicts_df = snapshots.classify_polls(responses_df).select("feed_id", "verdict")
    assert_rows(verdicts_df, [(0, "accepted"), (1, "http"), (2, "network")])
    published_df = snapshots.published_records(responses_df).select(
        "name", "temperature"
    )
    assert_rows(published_df, [("Côte", 31.5)])


def test_polling_resumes_after_restart_with_increasing_ids(feeds, landing, tmp_path):
    trigger = TriggerPolicy(pause_seconds=0.2, limit_seconds=3)
    batch_counts = []
    for _ in range(2):
        poller.run_poller(
            feeds, landing, str(tmp_path / "progress"), trigger, RESPONSES_BY_URL.get
        )
        batch_counts.append(len(landing.names()))
    polls = sorted(collect_records(landing.read()), key=lambda poll: poll.poll_id)
    assert 0 < batch_counts[0] < batch_counts[1]
    assert (
        len({poll.poll_id for poll in polls})
        == len(polls)
        == batch_counts[1] * len(RESPONSES_BY_URL)
    )
    assert [poll.polled_at for poll in polls] == sorted(
        poll.polled_at for poll in polls
    )


@pytest.mark.parametrize(
    "bad",
    [
        (1, "http://b.example"),
        (-1, "http://b.example"),
        (2, "file:///made/up"),
        (None, None),
    ],
)
def test_rejects_invalid_feed_list(spark, landing, tmp_path, bad):
    feeds_df = table(spark, [(1, "http://a.example"), bad], schemas.FEED_SCHEMA)
    with pytest.raises(ValueError, match="every feed"):
        poller.run_poller(
            feeds_df, landing, str(tmp_path / "progress"), DRAIN, RESPONSES_BY_URL.get
        )
    assert landing.names() == []


def test_http_get_preserves_status_and_replaces_invalid_utf8():
    response = io.BytesIO(b"caf\xc3\xa9 \xff")
    response.status = 203
    with patch.object(poller, "urlopen", return_value=response):
        assert poller.http_get("https://good.example/") == (203, "café �")


@pytest.mark.parametrize(
    "failure, status",
    [
        (HTTPError("https://busy.example/", 429, "slow down", None, None), 429),
        (URLError("unknown host"), None),
        (TimeoutError(), None),
        (IncompleteRead(b"{"), None),
    ],
)
def test_http_get_converts_exception_to_response(failure, status):
    with patch.object(poller, "urlopen", side_effect=failure):
        assert poller.http_get("https://busy.example/") == (status, None)
