"""HTTP GET over a table of requests, run inside executors with Arrow batches.

Each task fetches its rows with a small thread pool, because the work is
waiting on the network. Failures become rows (``status`` and ``error`` set),
never task failures, so one bad endpoint cannot stop a load. Error texts name
the failure kind only, never the body.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers: ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def _get(url: str | None, timeout: float) -> tuple[int | None, str | None, str | None]:
    import urllib.error
    import urllib.request

    if url is None:
        return None, None, "no url"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
            # Non-HTTP sources (file:, data:) carry no status; opening them is an answer.
            status = resp.status if resp.status is not None else 200
            return int(status), raw.decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        raw = exc.read() or b""
        return int(exc.code), raw.decode("utf-8", errors="replace"), f"http status {exc.code}"
    except Exception as exc:
        return None, None, type(exc).__name__


def fetch_text(
    requests: DataFrame,
    url_col: str = "url",
    timeout: float = 10.0,
    threads: int = 8,
    max_tasks: int | None = None,
) -> DataFrame:
    """Add ``status``, ``body`` and ``error`` from one GET of ``url_col`` per row.

    At most ``threads`` requests are in flight per task; ``max_tasks`` spreads
    the requests over that many partitions, so no more than
    ``max_tasks * threads`` requests reach the endpoints at once.
    """
    schema = T.StructType(requests.schema.fields + _RESULT_FIELDS)
    if max_tasks is not None:
        requests = requests.repartition(max_tasks)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                results = list(pool.map(lambda u: _get(u, timeout), pdf[url_col].tolist()))
                out = pdf.copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] for r in results]
                out["error"] = [r[2] for r in results]
                yield out

    return requests.mapInPandas(fetch, schema)


def check_sources(
    sources: DataFrame, url_col: str = "url", timeout: float = 10.0, threads: int = 8, max_tasks: int | None = None
) -> DataFrame:
    """Add ``status`` and ``available`` (a 200 answer) for each source, in one pass without polling."""
    fetched = fetch_text(sources, url_col, timeout, threads, max_tasks)
    return fetched.select(*sources.columns, "status", (F.coalesce(F.col("status") == 200, F.lit(False))).alias("available"))
