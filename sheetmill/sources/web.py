"""Fetch URLs over HTTP or replay recorded responses."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, struct, xxhash64

from sheetmill.scratch import stage
from sheetmill.sources.expand import expand_rows

RESPONSE_COLUMNS = ["url", "download_id", "http_status", "content_disposition", "body"]
IS_SUCCESSFUL_RESPONSE = "coalesce(http_status = 200, false) AND body IS NOT NULL"

_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class Web(Protocol):
    def fetch(self, sources: DataFrame, *url_aggs: Column) -> DataFrame:
        """Return one row of `RESPONSE_COLUMNS` per distinct `url`, with nulls if there was no response.

        Args:
            url_aggs: Aggregates over each URL's sources, added to its row without an extra join. They
                must ignore rows whose settings are all null.
        """


@dataclass(frozen=True)
class RecordedWeb:
    """Replays the latest recorded download for each URL, even if it failed and an older one succeeded."""

    downloads: DataFrame

    def fetch(self, sources: DataFrame, *url_aggs: Column) -> DataFrame:
        # Pick the latest download by timestamp and ID alone, to avoid grouping all bodies of a frequently polled URL.
        requests = sources.filter("url IS NOT NULL").withColumn("wanted", lit(True))
        history_df = self.downloads.select(
            "url", struct("fetched_at", "download_id").alias("arrival")
        )
        by_url = requests.unionByName(history_df, allowMissingColumns=True).groupBy(
            "url"
        )
        latest_id = F.max("arrival")["download_id"].alias("download_id")
        latest_df = by_url.agg(latest_id, bool_or("wanted").alias("wanted"), *url_aggs)
        latest_df = stage(latest_df.filter("wanted").drop("wanted"), "chosen-downloads")
        responses = self.downloads.select(*RESPONSE_COLUMNS).join(
            latest_df, ["url", "download_id"]
        )
        return responses.unionByName(
            latest_df.filter("download_id IS NULL"), allowMissingColumns=True
        )


@dataclass(frozen=True)
class LiveWeb:
    """Sends HTTP requests from the executors. Responses are staged, so downstream retries do not refetch them.

    Attributes:
        timeout: Timeout in seconds for each blocking operation of a request.
        attempts: Maximum attempts per URL. Missing responses and transient errors are retried.
        pause: Initial backoff in seconds; it doubles after each retry.
        connections: Maximum concurrent requests across the cluster. Defaults to one per core.
        opener: Sends a request, like `urllib.request.urlopen`. Override it for proxies, authentication or a
            private certificate authority.
    """

    timeout: float = 60
    attempts: int = 3
    pause: float = 1
    connections: int | None = None
    opener: Callable = urlopen

    def fetch(self, sources: DataFrame, *url_aggs: Column) -> DataFrame:
        num_partitions = (
            self.connections or sources.sparkSession.sparkContext.defaultParallelism
        )
        backoff_delays = [self.pause * 2**retry for retry in range(self.attempts - 1)]
        urls = (
            sources.filter("url IS NOT NULL")
            .groupBy("url")
            .agg(count("*").alias("uses"), *url_aggs)
            .drop("uses")
        )
        responses = expand_rows(
            urls.repartition(num_partitions, xxhash64("url")),
            ["url"],
            partial(_get_with_retries, self.opener, self.timeout, backoff_delays),
            "url string, download_id bigint, http_status int, content_disposition string, body binary",
            weigh=lambda response: len(response[-1] or b""),
        )
        return stage(responses, "answers")


def _get_with_retries(
    opener: Callable, timeout: float, pauses: list[float], url: str
) -> Iterator[tuple]:
    response = _send_request(opener, timeout, url)
    for delay in pauses:
        if response[0] not in _RETRYABLE_STATUSES:
            break
        time.sleep(delay)
        response = _send_request(opener, timeout, url)
    yield url, None, *response


def _send_request(
    opener: Callable, timeout: float, url: str
) -> tuple[int | None, str | None, bytes | None]:
    try:
        # URLs are untrusted input, so allow only HTTP(S) to block access to the executor's local files.
        if urlsplit(url).scheme not in ("http", "https"):
            return None, None, None
        request = Request(
            quote(url, safe=_URL_SAFE_CHARS), headers={"User-Agent": "sheetmill"}
        )
        with opener(request, timeout=timeout) as response:
            return (
                response.status,
                response.headers.get("Content-Disposition"),
                response.read(),
            )
    except HTTPError as error:
        return error.code, None, None
    except (OSError, HTTPException, ValueError):
        return None, None, None
