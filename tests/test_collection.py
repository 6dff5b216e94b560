"""Tests for API fetching and raw ingestion. The provider, responses and API key are fake; no network is used."""

import io
import json
import time
import urllib.error
from dataclasses import replace
from datetime import date

import pytest
from aerostrata.schemas import READINGS_SCHEMA
from aerostrata.sources import live
from aerostrata.sources.live import ApiClient, LiveProvider, http_get
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.registry import InvalidRegistry, read_registry
from tests.builders import make_entry, registry, rows, utc

API_KEY = "made-up-key"
CLIENT = ApiClient(
    "https://provider.invalid/air",
    API_KEY,
    calls_per_second=1000,
    workers=2,
    retry_waits=(0, 0),
)
FIRST_MINUTE = {
    "range_start": utc("1970-01-01 00:00"),
    "range_end": utc("1970-01-01 00:01"),
}
AS_OF = date(2024, 3, 15)


def make_stub_provider(
    edition: int = 1, failing_lat: float | None = None
) -> LiveProvider:
    """Build a stub provider that responds with ``edition``, or with HTTP 401 for latitude ``failing_lat``."""

    def transport(url, params, timeout):
        if params["lat"] == failing_lat:
            return 401, f"bad key {params['appid']}"
        return 200, json.dumps({"edition": edition})

    return LiveProvider(replace(CLIENT, transport=transport))


def read_landed_documents(raw_zone: RawZone) -> dict[str, dict]:
    return {
        path: json.loads(body)
        for path, body in rows(raw_zone.files(), "doc_path", "body")
    }


@pytest.fixture
def raw(spark, folder):
    return RawZone(spark, f"{folder}/raw")


@pytest.mark.parametrize(
    ("replies", "outcomes", "waits"),
    [
        ([(200, "{}")], [(200, "{}")], []),
        (
            [TimeoutError(), (200, '{"cut": '), (200, "{}")],
            [(None, None), (200, None), (200, "{}")],
            [2, 4],
        ),
        (
            [(429, "{}"), (200, "[]"), (200, '{"a": NaN}'), (200, "{}")],
            [(429, None), (200, None), (200, None)],
            [2, 4],
        ),
    ],
)
def test_request_is_attempted_up_to_three_times_with_backoff(
    monkeypatch, replies, outcomes, waits
):
    sleep_durations, calls = [], []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    monkeypatch.setattr(
        time,
        "monotonic",
        lambda: sum(seconds for seconds in sleep_durations if seconds >= 1),
    )

    def transport(*args):
        calls.append(args)
        if isinstance(reply := replies[len(calls) - 1], Exception):
            raise reply
        return reply

    client = ApiClient(
        CLIENT.base_url, API_KEY, calls_per_second=1000, transport=transport
    )
    attempts = client.send(
        [{"endpoint": "history", "lat": 1.0, "lon": 2.0} | FIRST_MINUTE]
    )
    assert [(call.http_status, call.body) for _, call in attempts] == outcomes
    assert [seconds for seconds in sleep_durations if seconds >= 1] == waits
    expected_params = {"lat": 1.0, "lon": 2.0, "start": 0, "end": 60, "appid": API_KEY}
    assert calls == [(f"{CLIENT.base_url}/history", expected_params, 15)] * len(
        outcomes
    )


def test_slow_and_failing_requests_do_not_block_healthy_requests():
    def transport(url, params, timeout):
        if params["lat"] % 10 == 0:
            time.sleep(0.5)
            raise TimeoutError
        time.sleep(0.1)
        return 200, "{}"

    client = replace(
        CLIENT,
        calls_per_second=40,
        workers=1,
        retry_waits=(0.2, 0.4),
        transport=transport,
    )
    start_times = {}
    for (request, _), call in client.send(
        {"endpoint": "current", "lat": n, "lon": 0} for n in range(100)
    ):
        start_times.setdefault(request["lat"], []).append(call.called_at.timestamp())
    assert [len(start_times[n]) for n in range(100)] == ([3] + [1] * 9) * 10
    for first, second, third in (start_times[n] for n in range(0, 100, 10)):
        assert second - first >= 0.7 and third - second >= 0.9
    # The 120 calls need 3 seconds at the rate limit. Run sequentially, they would take 30.
    timestamps = sorted(
        ts for attempt_times in start_times.values() for ts in attempt_times
    )
    assert start_times[99][0] - timestamps[0] < 4.5
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[44:])) >= 1
    )


def test_in_flight_calls_are_bounded_and_requests_are_consumed_lazily(monkeypatch):
    monkeypatch.setattr(live, "MOST_IN_FLIGHT", 3)
    requests = iter([{"endpoint": "current", "lat": n, "lon": 0} for n in range(50)])
    client = replace(CLIENT, transport=lambda *args: time.sleep(0.3) or (200, "{}"))
    next(client.send(requests))
    assert len(list(requests)) == 50 - 3 - 1


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_unauthorized(url, timeout):
        assert (url, timeout) == ("https://provider.invalid/air?lat=1.5&appid=a+b", 15)
        raise urllib.error.HTTPError(url, 401, "no", {}, io.BytesIO())

    monkeypatch.setattr("urllib.request.urlopen", raise_unauthorized)
    assert http_get(CLIENT.base_url, {"lat": 1.5, "appid": "a b"}, 15) == (401, "")


def test_read_registry_loads_json_or_defaults_to_built_in_cities(spark, tmp_path):
    cities = [{"abbr": "A", "nom": "Å", "lat": 1, "lon": 2.5, "pays": "XA"}]
    (tmp_path / "cities.json").write_text(json.dumps(cities, indent=2))
    assert rows(read_registry(spark, f"{tmp_path}/cities.json")) == [
        ("A", "Å", 1.0, 2.5, "XA")
    ]
    assert rows(read_registry(spark), "abbr") == [
        ("AMS",),
        ("BJS",),
        ("LON",),
        ("PAR",),
        ("TNR",),
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"abbr": None}, "1 without abbr"),
        ({"nom": ""}, "1 without nom"),
        ({"lat": 91}, "globe"),
        ({}, "repeated"),
    ],
)
def test_rejects_invalid_registry(spark, tmp_path, change, complaint):
    city = {"abbr": "A", "nom": "a", "lat": 90, "lon": -180, "pays": "XA"}
    (tmp_path / "cities.json").write_text(json.dumps([city, city | change]))
    with pytest.raises(InvalidRegistry, match=complaint):
        read_registry(spark, f"{tmp_path}/cities.json")
