"""Paged feed captures: which pages a pull keeps, and the records in them.

A pull reads pages 1, 2, ... of 200 records and stops at the first page that
is short (kept), empty (not kept) or failed (not kept: a missing page
number, a status other than 200, a timeout or a body that is not a JSON
array).  Pages after the stop are never used, whatever they hold.

The stop page is found with aggregations and one anti-join over
(pull, page) keys only, never by gathering a pull's pages in one task: the
page bodies stay where they were read, and each kept page is exploded into
records on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.dates import utc_day
from lakerefine.functions.json_text import is_one_json_value, mark_numbers, unmark_numbers
from lakerefine.schemas import BRONZE_FIELDS

PAGE_SIZE = 200

FULL, SHORT, EMPTY, ERROR = "full", "short", "empty", "error"


def classify_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One small row per page of a pull, bodies left behind: pull_id, page,
    requested_at, `elements` (array length, null when the body is not exactly
    one JSON array), `body_key` (a hash of the body) and `kind` (full, short,
    empty or error).

    A page requested again counts once, with the response to its latest
    request: a client asks again only when it could not use what it got.
    """
    ok = (F.col("status_code") == 200) & F.col("body").isNotNull() & is_one_json_value(F.col("body"))
    elements = F.when(ok, F.json_array_length("body")).cast("int")
    response = F.struct("requested_at", elements.alias("elements"), F.xxhash64("body").alias("body_key"))
    rows = pages.groupBy("pull_id", "page").agg(F.max(response).alias("response")).select("pull_id", "page", "response.*")
    e = F.col("elements")
    kind = (
        F.when(e.isNull(), F.lit(ERROR))
        .when(e == 0, F.lit(EMPTY))
        .when(e < page_size, F.lit(SHORT))
        .otherwise(F.lit(FULL))
    )
    return rows.withColumn("kind", kind)


def pull_ends(classified: DataFrame) -> DataFrame:
    """Per pull: `end_page`, the page that ends it, and `end_kind`.

    The end is the first page that is not full, or the first missing page
    number, whichever comes first.  A missing page ends the pull as an error.
    """
    keys = classified.select("pull_id", "page", "kind")
    first_bad = keys.where(F.col("kind") != FULL).groupBy("pull_id").agg(F.min("page").alias("bad"))
    present = keys.select("pull_id", "page").distinct()
    after = present.select("pull_id", (F.col("page") + 1).alias("page"))
    gaps = after.join(present, ["pull_id", "page"], "left_anti")
    # Page 1 is missing when the smallest page is larger than 1.
    starts = present.groupBy("pull_id").agg(F.min("page").alias("lowest"))
    first_gap = (
        gaps.groupBy("pull_id")
        .agg(F.min("page").alias("gap"))
        .join(starts, "pull_id")
        .select("pull_id", F.when(F.col("lowest") > 1, F.lit(1)).otherwise(F.col("gap")).alias("gap"))
    )
    ends = first_gap.join(first_bad, "pull_id", "left").select(
        "pull_id",
        F.least(F.col("gap"), F.coalesce(F.col("bad"), F.col("gap"))).alias("end_page"),
        (F.col("bad").isNotNull() & (F.col("bad") < F.col("gap"))).alias("_bad_end"),
    )
    end_kind = keys.select("pull_id", F.col("page").alias("end_page"), F.col("kind").alias("end_kind"))
    return (
        ends.join(end_kind, ["pull_id", "end_page"], "left")
        .select(
            "pull_id",
            "end_page",
            F.when(F.col("_bad_end"), F.col("end_kind")).otherwise(F.lit(ERROR)).alias("end_kind"),
        )
        .dropDuplicates(["pull_id"])
    )


def read_pages(classified: DataFrame) -> DataFrame:
    """The classified pages that each pull reads, up to and including the one
    that ends it, with `end_kind` and whether the page is `kept`."""
    kept = (F.col("page") < F.col("end_page")) | (F.col("kind") == SHORT)
    read = classified.join(pull_ends(classified), "pull_id").where(F.col("page") <= F.col("end_page"))
    return read.withColumn("kept", kept)


def kept_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages each pull keeps, with their bodies and element counts,
    plus the pull's stop reason and its stamped day (yyyyMMdd).

    The day is the UTC date of the pull's last read page request: the
    latest request among its pages up to and including the end page.
    Repeated copies of a response are dropped here, after the cheap key
    work, so each kept body crosses the network once.
    """
    read = read_pages(classify_pages(pages, page_size))
    last_read = read.groupBy("pull_id").agg(F.max("requested_at").alias("last_read_at"))
    stop = F.when(F.col("end_kind") == SHORT, F.lit("short")).when(F.col("end_kind") == EMPTY, F.lit("empty")).otherwise(
        F.lit("error")
    )
    keys = read.where("kept").join(last_read, "pull_id").select(
        "pull_id",
        "page",
        "requested_at",
        "elements",
        "body_key",
        stop.alias("stop_reason"),
        utc_day("last_read_at").alias("transaction_date"),
    )
    bodies = pages.select("pull_id", "page", "body", F.xxhash64("body").alias("body_key"))
    return bodies.join(keys, ["pull_id", "page", "body_key"]).dropDuplicates(["pull_id", "page"]).drop("body_key")


def pull_receipts(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per pull: pages kept, records kept, why it stopped and its day.

    A pull that keeps no page still gets a receipt (with zero pages).
    """
    classified = classify_pages(pages, page_size)
    per_pull = read_pages(classified).groupBy("pull_id", "end_kind").agg(
        F.count_if("kept").cast("int").alias("pages_read"),
        F.sum(F.when(F.col("kept"), F.col("elements")).otherwise(0)).cast("bigint").alias("records"),
        F.max("requested_at").alias("last_read_at"),
    )
    all_pulls = classified.select("pull_id").distinct()
    stop = F.when(F.col("end_kind") == SHORT, F.lit("short")).when(F.col("end_kind") == EMPTY, F.lit("empty")).otherwise(
        F.lit("error")
    )
    return all_pulls.join(per_pull, "pull_id", "left").select(
        "pull_id",
        utc_day("last_read_at").alias("transaction_date"),
        F.coalesce(F.col("pages_read"), F.lit(0)).alias("pages_read"),
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
        stop.alias("stop_reason"),
    )


def explode_records(pages_with_body: DataFrame, checked: bool = False) -> DataFrame:
    """One row per array element of each page body: `position` (0-based)
    and `record`, the element's JSON text with marked numbers.  Bodies that are not exactly one
    JSON array give no rows; `checked` says the bodies were already found to
    be single arrays (kept pages), so they are not checked again."""
    body = F.col("body")
    array = F.from_json(mark_numbers(body), "array<string>")
    if not checked:
        array = F.when(is_one_json_value(body), array)
    return pages_with_body.select(
        *[c for c in pages_with_body.columns if c != "body"],
        F.posexplode(array).alias("position", "record"),
    )


def record_id(record: Column) -> Column:
    """The id in the JSON text of a record."""
    return unmark_numbers(F.from_json(mark_numbers(record), "`id` string")["id"])


def with_record_fields(df: DataFrame, record: str, fields=BRONZE_FIELDS) -> DataFrame:
    """`df` with the named fields of the JSON text in column `record`: strings
    as they are, numbers as their JSON text, absent or null keys null.  Each
    text is parsed once."""
    parsed = F.from_json(mark_numbers(F.col(record)), ", ".join(f"`{f}` string" for f in fields))
    return df.withColumn("_parsed", parsed).select(*df.columns, *(unmark_numbers(F.col("_parsed")[f]).alias(f) for f in fields))


KNOWN_KEYS = BRONZE_FIELDS + ["transaction_date"]


def extra_keys(record: Column) -> Column:
    """The record's top-level keys that are not bronze fields, in order."""
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS])
    return F.filter(F.json_object_keys(record), lambda k: ~F.array_contains(known, k))


def page_records(pages: DataFrame) -> DataFrame:
    """Every element of every successful JSON-array page, kept or not."""
    rows = pages.select("pull_id", "page", "status_code", "body").distinct().where(F.col("status_code") == 200)
    exploded = explode_records(rows.drop("status_code"))
    own = unmark_numbers(F.from_json("record", "`transaction_date` string")["transaction_date"])
    return exploded.select(
        "pull_id",
        "page",
        F.col("position").cast("int").alias("position"),
        unmark_numbers(F.from_json("record", "`id` string")["id"]).alias("id"),
        F.coalesce(extra_keys(F.col("record")), F.array().cast("array<string>")).alias("extra_keys"),
        own.alias("own_date"),
    )


def page_elements(kept: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The elements of kept pages: pull_id, page, position, transaction_date
    and `record`, the element's JSON text; null for one that is no object,
    which has no fields.  Page columns named in `carry` follow."""
    body = F.col("body")
    # Only a text that begins like an object can be mistaken for one.
    kinds = F.when(
        F.regexp_like(body, F.lit(r'[\[,]\s*"\s*\{')),
        F.transform(F.from_json(body, "array<variant>"), lambda v: F.schema_of_variant(v) == "STRING"),
    )
    exploded = explode_records(kept.select("pull_id", "page", "transaction_date", "body", *carry, kinds.alias("is_text")), checked=True)
    is_object = F.ltrim("record").startswith("{") & ~F.coalesce(F.get("is_text", "position"), F.lit(False))
    return exploded.select(
        "pull_id",
        "page",
        F.col("position").cast("int").alias("position"),
        "transaction_date",
        F.when(is_object, F.col("record")).alias("record"),
        *carry,
    )


def ingest_records(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The records a pull lands: the elements of its kept pages, stamped with
    the pull's day (see `page_elements`)."""
    return page_elements(kept_pages(pages, page_size))


def daily_ingest(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Landed bronze records of every pull, with the sixteen text fields."""
    recs = ingest_records(pages, page_size)
    return with_record_fields(recs, "record").drop("record")


def stamp_ingest_date(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Landed records with the stamped day and the date each one carried."""
    recs = ingest_records(pages, page_size)
    own = unmark_numbers(F.from_json("record", "`transaction_date` string")["transaction_date"])
    return recs.select("pull_id", "page", "position", "transaction_date", own.alias("replaced"))


def stamped_line(record: Column, day: Column) -> Column:
    """The record as one JSON object line with transaction_date set to `day`.

    Unknown and nested keys, nulls and the numbers' text are kept; only the date is replaced.
    A null record gives an object that holds only the date.
    """
    entries = F.map_entries(F.from_json(record, "map<string,variant>"))
    keys = F.transform(entries, lambda e: e["key"])
    # Of a repeated key the last value counts, as in any JSON parser.
    last = F.filter(
        entries,
        lambda e, i: (e["key"] != "transaction_date") & ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]),
    )
    stamp = F.create_map(F.lit("transaction_date"), F.parse_json(F.concat(F.lit('"'), day, F.lit('"'))))
    return unmark_numbers(F.to_json(F.when(record.isNull(), stamp).otherwise(F.map_concat(F.map_from_entries(last), stamp))))


def landing_lines(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each landed record as an NDJSON line, numbered within its pull."""
    return numbered_lines(ingest_records(pages, page_size), page_size)


def numbered_lines(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The lines of stamped records.

    Every kept page but the last holds exactly `page_size` records, so a
    record's line number follows from its page and position alone.
    """
    return records.select(
        "pull_id",
        "transaction_date",
        ((F.col("page") - 1).cast("bigint") * page_size + F.col("position") + 1).alias("line_no"),
        stamped_line(F.col("record"), F.col("transaction_date")).alias("line"),
    )
