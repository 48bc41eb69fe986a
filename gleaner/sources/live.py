"""Live transport: send search, metadata and file requests from executors.

Requests are rows; a partition sends its rows one after another through one
HTTP session, pausing between requests to the same host.  Rows are
partitioned by host so the number of partitions bounds the load on each
repository (one partition per host by default).  The results have the same
columns as recorded responses, so a live run can be recorded and replayed.

The API key goes only to the origin of the search's repository, redirects
included: it is never sent to another host a hit links to, and it never
appears in a column.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType, TimestampType

from gleaner.functions.http import host_of
from gleaner.sources import fs
from gleaner.sources.bodies import STORED, BrokenBody, store_body

# Header that carries the repository API key.
TOKEN_HEADER = "X-Dataverse-key"
# Path of the search endpoint, and of the dataset-metadata endpoint (the
# ":persistentId" segment is literal).
SEARCH_PATH = "/api/search"
DATASET_PATH = "/api/datasets/:persistentId"
SEARCH_TIMEOUT = 30.0
METADATA_TIMEOUT = 30.0
FILE_TIMEOUT = 120.0
PAUSE_SECONDS = 0.5
MAX_REDIRECTS = 30


@dataclass(frozen=True)
class Answer:
    """What one request got: a status and body, or a transport error."""

    status: int | None
    body: bytes | None
    error: str | None


# (url, params, headers, timeout, follow_redirects) -> Answer
Requester = Callable[[str, dict, dict, float], Answer]


def origin(url: str) -> tuple[str, str]:
    parts = urlsplit(url)
    return parts.scheme.lower(), parts.netloc.lower()


def default_requester_factory() -> Callable[..., tuple[int, dict, bytes]]:
    """One HTTP session per partition, without automatic redirects.

    Returns ``send(url, params, headers, timeout) -> (status, headers, body)``.
    """
    import requests

    session = requests.Session()

    def send(url, params, headers, timeout):
        r = session.get(url, params=params, headers=headers, timeout=timeout, allow_redirects=False)
        return r.status_code, dict(r.headers), r.content

    return send


def streaming_requester_factory() -> Callable[..., tuple[int, dict, object]]:
    """As ``default_requester_factory``, but ``send`` returns the body in pieces as they arrive."""
    import requests

    session = requests.Session()

    def send(url, params, headers, timeout):
        r = session.get(url, params=params, headers=headers, timeout=timeout, allow_redirects=False, stream=True)
        return r.status_code, dict(r.headers), r.iter_content(1 << 20)

    return send


def fetch(send, url: str, params: dict, token: str | None, token_origin, timeout: float) -> Answer:
    """GET ``url``, following redirects by hand so the key only goes to ``token_origin``."""
    try:
        for _ in range(MAX_REDIRECTS + 1):
            headers = {TOKEN_HEADER: token} if token and origin(url) == token_origin else {}
            status, response_headers, body = send(url, params, headers, timeout)
            location = {k.lower(): v for k, v in response_headers.items()}.get("location")
            if status in (301, 302, 303, 307, 308) and location:
                url, params = urljoin(url, location), None
                continue
            return Answer(status, body, None)
        return Answer(None, None, "too many redirects")
    except Exception as exc:  # transport failures become rows, not task failures
        return Answer(None, None, f"{type(exc).__name__}: {exc}")


RESPONSE_FIELDS = [
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("error", StringType()),
]


class LiveTransport:
    """Answers requests over the network from executors.

    ``requester_factory`` builds one ``send`` function per partition (tests
    inject an in-process one); ``token`` is the repository API key.  Requests
    for search pages wait ``pause_seconds`` after the last one to the same
    host, all others ``other_pause_seconds``.
    """

    live = True
    #: How many times the pages of one round a search may be asked for in the next, whatever total the service claims.
    page_growth = 16

    def __init__(
        self,
        token: str | None = None,
        requester_factory: Callable[[], Callable] | None = None,
        partitions_per_host: int = 1,
        pause_seconds: float = PAUSE_SECONDS,
        other_pause_seconds: float = 0.0,
        timeouts: tuple[float, float, float] = (SEARCH_TIMEOUT, METADATA_TIMEOUT, FILE_TIMEOUT),
    ):
        self.token = token
        self.requester_factory = requester_factory or default_requester_factory
        self.body_requester_factory = requester_factory or streaming_requester_factory
        self.partitions_per_host = max(1, int(partitions_per_host))
        self.pause_seconds, self.other_pause_seconds = pause_seconds, other_pause_seconds
        self.search_timeout, self.metadata_timeout, self.file_timeout = timeouts

    def _by_host(self, requests: DataFrame, url_col: str, spread_col: str) -> DataFrame:
        """Requests to one host go to ``partitions_per_host`` partitions, so
        that many requests at most are in flight per host.  The partition
        count is explicit, so adaptive execution keeps it."""
        host = host_of(F.col(url_col))
        salt = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(self.partitions_per_host))
        n = requests.sparkSession.sparkContext.defaultParallelism
        return requests.repartition(n, F.xxhash64(host, salt))

    def _run(
        self, requests: DataFrame, build, body_type, body_name: str, timeout: float, pause: float, keep=None
    ) -> DataFrame:
        """Send the requests; ``keep`` turns each usable body into the value of
        its column while it arrives, so that no batch holds bodies."""
        out_schema = StructType(
            list(requests.schema.fields) + RESPONSE_FIELDS + [StructField(body_name, body_type)]
        )
        token, factory = self.token, self.body_requester_factory if keep else self.requester_factory
        names = requests.columns
        as_text = isinstance(body_type, StringType)

        def send_batches(batches):
            send = factory()
            last_host = {}
            for batch in batches:
                fetched, statuses, errors, bodies = [], [], [], []
                for row in batch.to_pylist():
                    try:
                        url, params, token_origin = build(row)
                        host = origin(url)
                    except ValueError as exc:  # a malformed URL gets no answer
                        answer = Answer(None, None, f"{type(exc).__name__}: {exc}")
                    else:
                        if host in last_host and pause > 0:
                            time.sleep(max(0.0, pause - (time.monotonic() - last_host[host])))
                        answer = fetch(send, url, params, token, token_origin, timeout)
                        if keep and answer.status is not None:
                            try:
                                usable = not 400 <= answer.status <= 599
                                answer = Answer(answer.status, keep(answer.body) if usable else None, None)
                            except BrokenBody as exc:
                                answer = Answer(None, None, str(exc))
                        last_host[host] = time.monotonic()
                    fetched.append(datetime.now(timezone.utc))
                    statuses.append(answer.status)
                    errors.append(answer.error)
                    body = answer.body
                    if as_text and body is not None:
                        body = body.decode("utf-8", errors="replace")
                    bodies.append(body)
                arrays = [batch.column(n) for n in names] + [
                    pa.array(fetched, pa.timestamp("us", tz="UTC")),
                    pa.array(statuses, pa.int32()),
                    pa.array(errors, pa.string()),
                    pa.array(bodies, to_arrow_type(body_type)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out_schema.fields])

        answered = requests.mapInArrow(send_batches, out_schema)
        return answered.withColumn("responded", F.col("http_status").isNotNull())

    def pages(self, requests: DataFrame) -> DataFrame:
        """GET {base_url}/api/search with q, type, per_page and start."""

        def build(row):
            params = {"q": row["q"], "type": row["type"], "per_page": row["per_page"], "start": row["page_start"]}
            return row["base_url"] + SEARCH_PATH, params, origin(row["base_url"])

        spread = self._by_host(requests, "base_url", "page_start")
        return self._run(spread, build, StringType(), "body", self.search_timeout, self.pause_seconds)

    def metadata(self, requests: DataFrame) -> DataFrame:
        """GET {base_url}/api/datasets/:persistentId?persistentId=...; the body is dropped."""

        def build(row):
            params = {"persistentId": row["dataset_persistent_id"]}
            return row["base_url"] + DATASET_PATH, params, origin(row["base_url"])

        spread = self._by_host(requests, "base_url", "dataset_persistent_id")
        answered = self._run(spread, build, BinaryType(), "_body", self.metadata_timeout, self.other_pause_seconds)
        return answered.drop("_body")

    def files(self, requests: DataFrame, with_content: bool = True) -> DataFrame:
        """GET each download_url; the key goes only to the hit's repository
        (``base_url`` column) and the body is kept whole."""

        def build(row):
            return row["download_url"], None, origin(row["base_url"]) if row.get("base_url") else None

        spread = self._by_host(requests, "download_url", "download_url")
        answered = self._run(spread, build, BinaryType(), "content", self.file_timeout, self.other_pause_seconds)
        return answered.withColumn("n_bytes", F.length("content").cast("bigint")).withColumn(
            "sha256", F.sha2(F.coalesce(F.col("content"), F.lit(b"").cast("binary")), 256)
        )

    def stage(self, requests: DataFrame, folder: str) -> DataFrame:
        """GET each download_url straight to a file under ``folder``, whatever
        its size; adds the length, hash and place of each stored body."""
        folder = fs.qualified(requests.sparkSession, folder)

        def build(row):
            return row["download_url"], None, origin(row["base_url"]) if row.get("base_url") else None

        spread = self._by_host(requests, "download_url", "download_url")
        answered = self._run(
            spread, build, STORED, "_stored", self.file_timeout, self.other_pause_seconds,
            keep=lambda body: store_body(folder, body),
        )
        return answered.select("*", "_stored.*").drop("_stored")
