"""Fetch venue responses for a DataFrame of requests, in parallel on the executors."""

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    replace,
    url_encode,
    when,
)

from chandlery import __version__
from chandlery.functions.columns import case_when
from chandlery.operators.ordering import add_row_numbers
from chandlery.schema import GRANULARITY_SECONDS, PAYLOAD_SCHEMA, SERIES_KEY
from chandlery.sources.feeds import FEEDS, Feed
from chandlery.sources.inputs import Inputs
from chandlery.storage.files import Location
from chandlery.storage.table import table_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30.0
CONNECTIONS_PER_VENUE = 8
# Backoff delay before each retry of a rate-limited request (HTTP 429).
RETRY_DELAYS_SECONDS = (2.0, 10.0, 60.0)

# Takes a request row and a timeout in seconds; returns the HTTP status and response body.
Transport = Callable[[Mapping[str, Any], float], tuple[int, str | None]]

_MAX_BUFFERED_RESPONSES = 256
_RESPONSE_FIELDS = (
    ("payload_id", "bigint", pa.int64()),
    ("venue", "string", pa.string()),
    ("venue_symbol", "string", pa.string()),
    ("granularity", "string", pa.string()),
    ("fetched_at", "timestamp_ntz", pa.timestamp("us")),
    ("url", "string", pa.string()),
    ("http_status", "int", pa.int32()),
    ("body", "string", pa.string()),
    ("error", "string", pa.string()),
)


def plan_requests(
    symbols: DataFrame, granularities: Sequence[str], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Build one ``fetch_payloads`` request per symbol and granularity for venues with a feed."""
    seconds = case_when("granularity", GRANULARITY_SECONDS)
    substitutions = {
        "{symbol}": url_encode("venue_symbol"),
        "{granularity}": url_encode("granularity"),
        "{seconds}": seconds,
        "{minutes}": when(seconds % 60 == 0, floor(seconds / 60)),
    }
    url = case_when("venue", {feed.venue: feed.url for feed in feeds}).cast("string")
    for placeholder, value in substitutions.items():
        # Leave unresolved placeholders in the URL so the venue rejects the request.
        replacement = coalesce(value.cast("string"), lit(placeholder))
        url = replace(url, lit(placeholder), replacement)
    return (
        symbols.filter(col("venue").isin([feed.venue for feed in feeds]))
        .withColumn("granularity", explode(lit(list(granularities))))
        .select(*SERIES_KEY, url.alias("url"))
    )


def http_get(request: Mapping[str, Any], timeout: float) -> tuple[int, str]:
    """GET the request's ``url`` and return the status and body, even for HTTP error statuses."""
    url = request["url"]
    if urllib.parse.urlsplit(url or "").scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {url!r}")
    http_request = urllib.request.Request(
        url, headers={"User-Agent": f"chandlery/{__version__}"}
    )
    try:
        response = urllib.request.urlopen(http_request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


def fetch_payloads(
    requests: DataFrame,
    target: str,
    *,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    connections_per_venue: int = CONNECTIONS_PER_VENUE,
    waits: Sequence[float] = RETRY_DELAYS_SECONDS,
    batch_id: str | None = None,
) -> DataFrame:
    """Execute the requests and append the responses to the ``payloads`` table under ``target``.

    ``requests`` must have ``venue``, ``venue_symbol``, ``granularity`` and ``url`` columns. Failed
    requests are stored with their ``error`` and do not fail the job. Each venue's requests are
    split across ``connections_per_venue`` sequential queues, which caps concurrency regardless of
    cluster size. On HTTP 429, a queue backs off and retries using the delays in ``waits``.

    All responses share a ``batch_id``, generated if not provided. A batch that is already stored
    is not fetched again. ``payload_id`` values continue from the table's current maximum. The
    result is read back from storage, so evaluating it never resends a request.
    """
    spark = requests.sparkSession
    batch_id = batch_id or str(uuid.uuid4())
    batch_path = f"{table_path(target, 'payloads')}/fetch=id-{batch_id}"
    if not Location(spark, f"{batch_path}/_SUCCESS").exists():
        queue_id = col("payload_id") % connections_per_venue
        queued_requests = add_row_numbers(
            requests, SERIES_KEY, "payload_id"
        ).withColumn("_queue", queue_id)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, connections_per_venue
        )
        responses = queued_requests.repartition(
            num_partitions, "venue", "_queue"
        ).mapInArrow(
            partial(_fetch_all, partial(_fetch, transport, timeout, waits)),
            ", ".join(f"{name} {dtype}" for name, dtype, _ in _RESPONSE_FIELDS),
        )
        payload_id = col("payload_id") + _last_payload_id(Inputs(spark, target))
        payloads = responses.withColumns(
            {"payload_id": payload_id, "batch_id": lit(batch_id)}
        )
        payloads.write.parquet(batch_path, "overwrite")
    return spark.read.schema(f"{PAYLOAD_SCHEMA}, error string").parquet(batch_path)


def _last_payload_id(inputs: Inputs) -> int:
    return (
        inputs.has("payloads")
        and inputs.payloads().agg(F.max("payload_id")).first()[0]
        or 0
    )


def _fetch(
    transport: Transport,
    timeout: float,
    waits: Sequence[float],
    request: Mapping[str, Any],
) -> dict[str, Any]:
    response = {name: request[name] for name in ("payload_id", *SERIES_KEY, "url")}
    try:
        for delay in (0, *waits):
            time.sleep(delay)
            response["http_status"], response["body"] = transport(request, timeout)
            if response["http_status"] != HTTPStatus.TOO_MANY_REQUESTS:
                break
    except Exception as error:
        response["error"] = f"{type(error).__name__}: {error}"
    response["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
    return response


def _fetch_all(
    fetch: Callable[[Mapping[str, Any]], dict[str, Any]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process a partition's request queues concurrently, with one thread per queue."""
    schema = pa.schema([(name, dtype) for name, _, dtype in _RESPONSE_FIELDS])
    for batch in batches:
        for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
            queues = defaultdict(list)
            for request in batch.slice(offset, _MAX_BUFFERED_RESPONSES).to_pylist():
                queues[request["venue"], request["_queue"]].append(request)
            with ThreadPoolExecutor(len(queues)) as pool:
                queue_responses = list(
                    pool.map(lambda queue: list(map(fetch, queue)), queues.values())
                )
            yield pa.RecordBatch.from_pylist(sum(queue_responses, []), schema)
