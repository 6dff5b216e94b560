"""Client for the live air-pollution API, called from parallel tasks under a global rate limit."""

from __future__ import annotations

import heapq
import http.client
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata.frames import checkpoint
from aerostrata.operators.numbering import with_sorted_sequence
from aerostrata.schemas import API_CALLS_SCHEMA
from aerostrata.session import new_work_folder
from aerostrata.sources.provider import (
    MAX_ATTEMPTS,
    REQUEST,
    RETRY_WAITS,
    TIMEOUT_SECONDS,
    recorded_outcomes,
)
from aerostrata.sources.table import Table

# Path of each endpoint, relative to the provider's base URL.
ENDPOINT_PATHS = {"current": "", "history": "/history"}

# Maximum concurrent calls per worker. Each in-flight call uses one thread.
MOST_IN_FLIGHT = 256

_CALL_BATCH_SIZE = 64

Transport = Callable[[str, Mapping[str, object], float], tuple[int, str]]


def http_get(
    url: str, parameters: Mapping[str, object], timeout: float
) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        with urllib.request.urlopen(
            f"{url}?{urllib.parse.urlencode(parameters)}", timeout=timeout
        ) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, ""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class CallResult(NamedTuple):
    """The result of one attempt. The status is None if there was no response; the body is None if the call failed."""

    called_at: datetime
    elapsed_ms: int
    http_status: int | None
    body: str | None


class PendingRequest(NamedTuple):
    """A request and its number of failed attempts so far."""

    request: Mapping
    failures: int


class _RequestQueue:
    """A worker's pending requests. Due retries take priority, and new requests are read lazily."""

    def __init__(self, requests: Iterable[Mapping]):
        self._fresh = iter(requests)
        self._retries = []
        self._order = count()
        self._upcoming = next(self._fresh, None)

    def retry(self, pending: PendingRequest, delay: float) -> None:
        heapq.heappush(
            self._retries, (time.monotonic() + delay, next(self._order), pending)
        )

    def pause(self) -> float | None:
        """Return the seconds until the next request is ready, or None if the queue is empty."""
        if self._upcoming is not None:
            return 0
        return max(self._retries[0][0] - time.monotonic(), 0) if self._retries else None

    def take(self) -> PendingRequest:
        if self._retries and self._retries[0][0] <= time.monotonic():
            return heapq.heappop(self._retries)[-1]
        request, self._upcoming = self._upcoming, next(self._fresh, None)
        return PendingRequest(request, 0)


@dataclass(frozen=True)
class ApiClient:
    """Rate-limited client for the API at ``base_url``, used by ``workers`` parallel tasks.

    Wall-clock time is divided into slots of ``1 / calls_per_second`` seconds, assigned to workers round-robin.
    Every call, including retries, waits for one of its worker's slots. This enforces a global rate limit without
    coordination between workers, even when a lost task is rerun. Workers do not block on responses or retry
    backoff, so slow or failing requests delay the others only by the slots they consume.

    The access key is kept out of DataFrames, query plans and messages. Exception messages and HTTP error
    bodies are discarded because they could contain it.
    """

    base_url: str
    access_key: str = field(repr=False)
    calls_per_second: float = 1.0
    workers: int = 4
    retry_waits: tuple[float, float] = RETRY_WAITS
    transport: Transport = http_get

    @property
    def calls_in_flight(self) -> int:
        """The concurrency a worker needs to use all its slots if every call times out, capped at ``MOST_IN_FLIGHT``."""
        return min(
            math.ceil(TIMEOUT_SECONDS * self.calls_per_second / self.workers) + 1,
            MOST_IN_FLIGHT,
        )

    def send(
        self, requests: Iterable[Mapping], worker_id: int = 0
    ) -> Iterator[tuple[PendingRequest, CallResult]]:
        """Send each request until it succeeds or runs out of retries, yielding every attempt as it completes."""
        queue = _RequestQueue(requests)
        slots = self._slots(worker_id)
        in_flight: dict[Future[CallResult], PendingRequest] = {}
        with ThreadPoolExecutor(self.calls_in_flight) as pool:
            while in_flight or queue.pause() is not None:
                delay = queue.pause() if len(in_flight) < self.calls_in_flight else None
                if delay == 0:
                    next(slots)
                    pending = queue.take()
                    in_flight[pool.submit(self._call, pending.request)] = pending
                elif not in_flight:
                    time.sleep(delay)
                for future in wait(in_flight, delay, FIRST_COMPLETED).done:
                    (request, failures), result = in_flight.pop(future), future.result()
                    if result.body is None and failures < len(self.retry_waits):
                        queue.retry(
                            PendingRequest(request, failures + 1),
                            self.retry_waits[failures],
                        )
                    yield PendingRequest(request, failures), result

    def _slots(self, worker_id: int) -> Iterator[int]:
        """Yield the worker's rate-limit slots, sleeping until each one starts. Unused slots do not accumulate."""
        slot = 0
        while True:
            now = time.time()
            earliest_slot = max(math.floor(now * self.calls_per_second), slot) + 1
            slot = earliest_slot + (worker_id - earliest_slot) % self.workers
            time.sleep(max(0.0, slot / self.calls_per_second - now))
            yield slot

    def _call(self, request: Mapping) -> CallResult:
        url = self.base_url + ENDPOINT_PATHS[request["endpoint"]]
        parameters = {
            "lat": request["lat"],
            "lon": request["lon"],
            "appid": self.access_key,
        }
        if request["endpoint"] == "history":
            parameters |= {
                bound: int(request[f"range_{bound}"].timestamp())
                for bound in ("start", "end")
            }
        called_at = datetime.now(UTC)
        start_time = time.monotonic()
        status = None
        try:
            status, body = self.transport(url, parameters, TIMEOUT_SECONDS)
            succeeded = status < 400 and isinstance(
                json.loads(body, parse_constant=_reject_constant), dict
            )
        except (OSError, ValueError, RecursionError, http.client.HTTPException):
            succeeded = False
        return CallResult(
            called_at,
            round((time.monotonic() - start_time) * 1000),
            status,
            body if succeeded else None,
        )


def _make_calls(
    batches: Iterator[pa.RecordBatch], client: ApiClient, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Send one worker's requests and yield the call log. Attempt IDs count up from each request's ``call_id``."""
    requests = (request for batch in batches for request in batch.to_pylist())
    for calls in batched(
        client.send(requests, TaskContext.get().partitionId()), _CALL_BATCH_SIZE
    ):
        rows = [
            request | result._asdict() | {"call_id": request["call_id"] + failures}
            for (request, failures), result in calls
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass(frozen=True)
class LiveProvider:
    """Provider backed by the live API. Within a batch, requests for cities with the same coordinates are deduplicated.

    Requests are sent in batches of about ``wave_seconds`` each, so an interruption loses at most that much work.
    They are staged once, partitioned by batch number (``wave``), and each batch reads only its own partition.
    If ``call_log`` is set, every call is appended to it so that a run can be inspected or replayed.
    """

    client: ApiClient
    call_log: Table | None = None
    wave_seconds: float = 600

    @property
    def ready(self) -> bool:
        return bool(self.client.base_url and self.client.access_key)

    def answers(self, requests: DataFrame) -> Iterator[DataFrame]:
        if not self.ready:
            return
        start_id = (
            self.call_log.versions.note().get("next_ticket", 0) if self.call_log else 0
        )
        # This sort keeps cities with the same coordinates adjacent, while still allowing a large group to be split.
        queue, request_count = with_sorted_sequence(
            requests, [*REQUEST, "doc_path"], "ticket", start_id
        )
        spark = requests.sparkSession
        batch_size = math.ceil(self.client.calls_per_second * self.wave_seconds)
        folder = new_work_folder(spark, "requests")
        queue.selectExpr(
            "*", f"(ticket - {start_id}) div {batch_size} AS wave"
        ).write.parquet(folder, partitionBy="wave")
        for batch_id in range(math.ceil(request_count / batch_size)):
            batch = spark.read.schema(queue.schema).parquet(f"{folder}/wave={batch_id}")
            calls = self._send(
                batch.groupBy(*REQUEST).agg(F.min("ticket").alias("ticket"))
            )
            if self.call_log:
                self.call_log.append(calls, {"next_ticket": start_id + request_count})
            yield batch.drop("ticket").join(
                recorded_outcomes(calls).drop("answered").hint("merge"), list(REQUEST)
            )

    def _send(self, batch: DataFrame) -> DataFrame:
        """Send a batch of requests and checkpoint the results so that downstream actions cannot repeat the calls."""
        workers = self.client.workers
        schema = StructType.fromDDL(API_CALLS_SCHEMA)
        with_call_ids = batch.withColumn("call_id", col("ticket") * MAX_ATTEMPTS)
        repartitioned = with_call_ids.repartitionById(
            workers, pmod("ticket", workers).cast("int")
        )
        send = partial(_make_calls, client=self.client, schema=to_arrow_schema(schema))
        return checkpoint(repartitioned.mapInArrow(send, schema))
