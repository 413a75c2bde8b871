"""HTTP endpoints fetched on executors, once or on a fixed interval.

URLs are rows of a DataFrame, so the fetching is spread over tasks: each task
fetches its share of URLs with Python's own HTTP client, with a timeout and a
bounded number of retries.  ``file://`` URLs work the same way, which lets
tests run without a server.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import run_dir

FETCH_SCHEMA = "status_code int, elapsed_ms int, body string, error string"


def _fetcher(timeout: float, retries: int, headers: dict | None):
    hdrs = dict(headers or {})

    def fetch_one(url: str):
        import urllib.error
        import urllib.request

        last = None
        for attempt in range(retries + 1):
            start = time.monotonic()
            try:
                req = urllib.request.Request(url, headers=hdrs)
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    data = resp.read()
                    status = getattr(resp, "status", None) or 200
                return status, int((time.monotonic() - start) * 1000), data.decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace") if e.fp else None
                return e.code, int((time.monotonic() - start) * 1000), body, str(e)
            except Exception as e:
                last = str(e)
                if attempt < retries:
                    time.sleep(min(2 ** attempt * 0.1, 2.0))
        return None, None, None, last

    def fetch_batches(batches):
        import pyarrow as pa

        for batch in batches:
            # One row at a time, so that a task holds one body.
            for row in (batch.slice(i, 1) for i in range(len(batch))):
                status, elapsed, body, error = fetch_one(row.column("url")[0].as_py())
                cols = {name: row.column(name) for name in row.schema.names}
                cols["status_code"] = pa.array([status], pa.int32())
                cols["elapsed_ms"] = pa.array([elapsed], pa.int32())
                cols["body"] = pa.array([body], pa.string())
                cols["error"] = pa.array([error], pa.string())
                yield pa.RecordBatch.from_pydict(cols)

    return fetch_batches


def http_fetch(endpoints: DataFrame, url_col: str = "url", timeout: float = 10.0, retries: int = 2,
               headers: dict | None = None, partitions: int | None = None) -> DataFrame:
    """GET each URL once on the executors; adds status, latency, body and error.

    The URLs are spread over ``partitions`` tasks, by default one per core.
    """
    df = endpoints.withColumnRenamed(url_col, "url") if url_col != "url" else endpoints
    df = df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    schema = f"{fields}, {FETCH_SCHEMA}"
    return df.mapInArrow(_fetcher(timeout, retries, headers), schema)


def http_poll(spark: SparkSession, endpoints: DataFrame, on_poll, interval_seconds: float,
              max_polls: int | None = None, checkpoint: str | None = None, url_col: str = "url",
              timeout: float = 10.0, wait: bool = True):
    """Poll the endpoints every ``interval_seconds``, forever or ``max_polls`` times.

    A ``rate-micro-batch`` source emits one tick per micro-batch; each batch
    fetches every endpoint again and passes the whole snapshot, with its
    ``poll_no``, to ``on_poll(df, poll_no)`` (for example to publish it).
    Returns the streaming query; a bounded run stops after its last poll, and
    raises what a failed poll raised.  With ``wait=False`` it returns at once:
    pass the query to ``finish_polls``.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()

    def run(batch: DataFrame, batch_id: int) -> None:
        if max_polls is not None and batch_id >= max_polls:
            return
        snap = http_fetch(endpoints.withColumn("poll_no", F.lit(batch_id)), url_col, timeout=timeout)
        on_poll(snap, batch_id)

    q = ticks.writeStream.foreachBatch(run).trigger(processingTime=f"{interval_seconds} seconds").option(
        "checkpointLocation", checkpoint or run_dir(spark, "polls")).start()
    if wait and max_polls is not None:
        finish_polls(q, max_polls)
    return q


def finish_polls(query: StreamingQuery, max_polls: int) -> None:
    """Wait for a bounded poller's last poll, stop it, and raise what a failed poll raised."""
    while query.isActive and (query.lastProgress or {}).get("batchId", -1) < max_polls - 1:
        time.sleep(0.1)
    failure = query.exception()
    query.stop()
    if failure:
        raise failure
