"""The live paged feed as a Spark data source, fetched in parallel waves.

`PagedFeedSource` (format "paged_feed") turns a range of page numbers into
input partitions; each executor task requests its pages with a timeout and
yields one capture row per request, in the same shape as a saved capture:
pull_id, page, requested_at, status_code (null on a timeout or transport
error), request_url and body.

`fetch_pull` drives the waves: it reads `wave` pages at a time, stages each
wave's rows once under the scratch root (so later actions never fetch
again), looks only at the small page summaries to see whether the pull's end
is in the wave, and stops there.  The staged capture then goes through the
same stop rules as any saved capture (`sources.pages`).

`fetch_attempts` does the same with retries: a page whose answer is no JSON
array is asked for again, and every attempt is logged as a row of its own, to
be judged by `sources.attempts`.

URL templates use `{page}` and `{per_page}`; `file://` URLs let tests and
replays serve pages from files (a folder URL reads the data file inside).
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakerefine.session import new_scratch_path
from lakerefine.sources import attempts as AT
from lakerefine.sources import pages as PG
from lakerefine.tasks import ship_package

CAPTURE_SCHEMA = (
    "pull_id bigint, page int, requested_at timestamp, status_code int, request_url string, body string"
)


def _read_file(path: str) -> str:
    if os.path.isdir(path):
        names = sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))
        if not names:
            raise FileNotFoundError(path)
        path = os.path.join(path, names[0])
    with open(path, encoding="utf-8") as f:
        return f.read()


def request_page(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one request; (None, None) on a timeout or failure."""
    if url.startswith("file://"):
        try:
            return 200, _read_file(url[len("file://"):])
        except OSError:
            return None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def is_page(status: int | None, body: str | None) -> bool:
    """Whether an answer is a page of records, so that no retry is needed."""
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


class PartialPullError(RuntimeError):
    """A pull ended at a failed page, so it may lack records."""


class PageRange(InputPartition):
    def __init__(self, pages: list[int]):
        super().__init__(pages)
        self.pages = pages


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.pull_id = int(options.get("pull_id", "0"))
        self.first = int(options.get("first_page", "1"))
        self.count = int(options.get("pages", "1"))
        self.per_page = int(options.get("per_page", str(PG.PAGE_SIZE)))
        self.timeout = float(options.get("timeout", "10"))
        self.per_task = max(1, int(options.get("pages_per_task", "1")))
        self.tries = int(options["tries"]) if "tries" in options else None
        self.pause = float(options.get("pause", "1"))

    def partitions(self):
        pages = list(range(self.first, self.first + self.count))
        return [PageRange(pages[i : i + self.per_task]) for i in range(0, len(pages), self.per_task)]

    def read(self, partition: PageRange):
        for page in partition.pages:
            url = self.url.format(page=page, per_page=self.per_page)
            for attempt in range(1, (self.tries or 1) + 1):
                if attempt > 1:
                    time.sleep(self.pause * 2 ** (attempt - 2))
                requested = _dt.datetime.now(_dt.timezone.utc)
                status, body = request_page(url, self.timeout)
                if self.tries is None:
                    yield (self.pull_id, page, requested, status, url, body)
                else:
                    yield (self.pull_id, page, attempt, requested, status, body)
                if is_page(status, body):
                    break


class PagedFeedSource(DataSource):
    """`spark.read.format("paged_feed").option("url", ...).load()`.

    With the option `tries` a failed page is asked for up to so many times,
    `pause` seconds after the first failure and twice as long after each
    further one, and the rows are those of an attempt log.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return AT.ATTEMPT_SCHEMA if "tries" in self.options else CAPTURE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def register(spark: SparkSession) -> None:
    ship_package()
    spark.dataSource.register(PagedFeedSource)


def fetch_pull(
    spark: SparkSession,
    url: str,
    pull_id: int,
    wave: int = 16,
    per_page: int = PG.PAGE_SIZE,
    timeout: float = 10.0,
    on_error: str = "raise",
) -> DataFrame:
    """Fetch one pull in waves of `wave` parallel page requests until a wave
    holds its end; return the staged capture rows of all waves fetched.

    A pull that ends at a failed page raises `PartialPullError`; with
    `on_error="truncate"` it keeps the pages before that one.
    """
    if on_error not in ("raise", "truncate"):
        raise ValueError(f"on_error is 'raise' or 'truncate', not {on_error!r}")
    register(spark)
    root = new_scratch_path(spark, f"feed-{pull_id}")
    first = 1
    while True:
        rows = (
            spark.read.format("paged_feed")
            .option("url", url)
            .option("pull_id", str(pull_id))
            .option("first_page", str(first))
            .option("pages", str(wave))
            .option("per_page", str(per_page))
            .option("timeout", str(timeout))
            .load()
        )
        rows.write.mode("errorifexists").parquet(f"{root}/first_page={first}")
        staged = spark.read.schema(CAPTURE_SCHEMA).parquet(f"{root}/first_page={first}")
        summary = PG.classify_pages(staged, per_page)
        end = summary.where(F.col("kind") != PG.FULL).orderBy("page").first()
        if end:
            break
        first += wave
    if end["kind"] == PG.ERROR and on_error == "raise":
        raise PartialPullError(f"pull {pull_id} failed at page {end['page']}")
    return spark.read.schema(CAPTURE_SCHEMA).option("basePath", root).parquet(root).drop("first_page")


def fetch_attempts(
    spark: SparkSession,
    url: str,
    pull_id: int,
    wave: int = 16,
    per_page: int = PG.PAGE_SIZE,
    timeout: float = 10.0,
    tries: int = 3,
    pause: float = 1.0,
) -> DataFrame:
    """The attempt log of one pull, fetched in waves of `wave` parallel pages
    until a wave holds its end; each wave is staged once."""
    register(spark)
    root = new_scratch_path(spark, f"attempts-{pull_id}")
    options = {"url": url, "pull_id": pull_id, "pages": wave, "per_page": per_page, "timeout": timeout, "tries": tries, "pause": pause}
    first, full = 1, wave
    while full == wave:
        path = f"{root}/first_page={first}"
        spark.read.format("paged_feed").options(**options, first_page=first).load().write.parquet(path)
        staged = spark.read.schema(AT.ATTEMPT_SCHEMA).parquet(path)
        full = AT.page_answers(staged, per_page).where(F.col("kind") == PG.FULL).count()
        first += wave
    return spark.read.schema(AT.ATTEMPT_SCHEMA).option("basePath", root).parquet(root).drop("first_page")


def fetch_records(spark: SparkSession, url: str, pull_id: int, per_page: int = PG.PAGE_SIZE, **kwargs) -> DataFrame:
    """The records the pull keeps, with the sixteen bronze fields."""
    return PG.daily_ingest(fetch_pull(spark, url, pull_id, per_page=per_page, **kwargs), per_page)
