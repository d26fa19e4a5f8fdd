"""Lookups on the published counts.

A lookup has optional exact filters on the day and the city and returns at
most 100 rows.  Parameters are bound as literals, never pasted into SQL, so a
quoted or SQL-like value only ever matches itself.

`batch_lookup` answers a whole table of requests in one plan.  Requests are
split by which parameters they carry; each kind joins on exactly those keys
against answers that are already cut to 100 rows per key.  The cut is a
ranked window whose partial top-k runs before the shuffle, so a hot day or
city never moves more than 100 rows per input partition.  Requests with no
parameter share one global top-100, computed once as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.numbers import WHITE_SPACE
from lakerefine.functions.text import place_key
from lakerefine.operators import quality as Q
from lakerefine.operators import refine as R
from lakerefine.schemas import GOLD_SCHEMA
from lakerefine.session import materialize

LOOKUP_LIMIT = 100
# Which rows a capped answer keeps: the first in this order.
ANSWER_ORDER = ["transaction_date", "state_province", "city", "brewery_type"]


def given(value: str | None) -> bool:
    """A parameter filters only when it is present and non-empty."""
    return value is not None and value != ""


def filter_optional_equals(df: DataFrame, equals: Mapping[str, str | None]) -> DataFrame:
    """Keep rows equal to every given parameter (column -> value)."""
    for column, value in equals.items():
        if given(value):
            df = df.where(F.col(column) == F.lit(value))
    return df


def limit_rows(df: DataFrame, n: int = LOOKUP_LIMIT, order_by: Sequence[str] = ()) -> DataFrame:
    """At most n rows; ordered first when `order_by` is given (top-k plan)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def lookup(counts: DataFrame, date: str | None = None, city: str | None = None, n: int = LOOKUP_LIMIT) -> DataFrame:
    """One lookup: optional exact day and city filters, at most n rows."""
    rows = filter_optional_equals(counts, {"transaction_date": date, "city": city})
    return limit_rows(rows, n, ANSWER_ORDER)


def published_counts(bronze: DataFrame) -> DataFrame:
    """Counts that the daily jobs publish, per day, without writing them.

    A day is published when its clean rows pass the silver rules and its
    counts pass the gold rules; other days contribute nothing.
    """
    clean = materialize(R.clean_listings(bronze))
    counts = R.count_by_group(clean)
    silver_ok = Q.passing_groups(Q.evaluate(clean, Q.SILVER_RULES, ["transaction_date"]), ["transaction_date"])
    gold_ok = Q.passing_groups(Q.evaluate(counts, Q.GOLD_RULES, ["transaction_date"]), ["transaction_date"])
    # Both sides hold one row per day, so the semi-joins broadcast them.
    published = counts.join(silver_ok, "transaction_date", "left_semi").join(gold_ok, "transaction_date", "left_semi")
    return published.select(*[f.name for f in GOLD_SCHEMA.fields])


def _top_per(counts: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in ANSWER_ORDER])
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def batch_lookup(
    requests: DataFrame,
    counts: DataFrame,
    n: int = LOOKUP_LIMIT,
    city_param: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Answer every request (request_id, date_param, city_param) at once.

    Returns one row per (request, matching count row), at most n per request,
    plus the request columns named in `keep`.  `city_param` replaces the raw
    city parameter (for folded lookups).  Each answer is the first n matches
    in ANSWER_ORDER, which starts with the day, so restricting an answer to
    days up to some cutoff leaves the first matches of those days.
    """
    city = F.col("city_param") if city_param is None else city_param
    date = F.col("date_param")
    has_date = date.isNotNull() & (date != "")
    has_city = city.isNotNull() & (city != "")
    req = requests.select(
        "request_id",
        *keep,
        F.when(has_date, date).alias("_date"),
        F.when(has_city, city).alias("_city"),
    )
    out_cols = ["request_id", "transaction_date", "state_province", "brewery_type", "city", "brewery_count", *keep]

    both = req.where(F.col("_date").isNotNull() & F.col("_city").isNotNull()).join(
        _top_per(counts, ["transaction_date", "city"], n),
        (F.col("_date") == F.col("transaction_date")) & (F.col("_city") == F.col("city")),
    )
    by_date = req.where(F.col("_date").isNotNull() & F.col("_city").isNull()).join(
        _top_per(counts, ["transaction_date"], n), F.col("_date") == F.col("transaction_date")
    )
    by_city = req.where(F.col("_date").isNull() & F.col("_city").isNotNull()).join(
        _top_per(counts, ["city"], n), F.col("_city") == F.col("city")
    )
    # Every parameterless request gets the same global top-n.  It is found
    # once, as a scalar subquery holding an array of at most n rows, and each
    # such request unpacks that array: no join at all.
    answer_cols = ["transaction_date", "state_province", "brewery_type", "city", "brewery_count"]
    top = (
        counts.orderBy(*[F.col(c).asc_nulls_last() for c in ANSWER_ORDER])
        .limit(n)
        .agg(F.collect_list(F.struct(*answer_cols)).alias("rows"))
        .scalar()
    )
    unfiltered = (
        req.where(F.col("_date").isNull() & F.col("_city").isNull())
        .select("request_id", *keep, F.explode(top).alias("_row"))
        .select("request_id", *keep, *[F.col(f"_row.{c}").alias(c) for c in answer_cols])
    )
    parts = [both, by_date, by_city, unfiltered]
    result = parts[0].select(*out_cols)
    for p in parts[1:]:
        result = result.unionByName(p.select(*out_cols))
    return result


def folded_city_param() -> Column:
    """The city parameter folded and lower-cased like the stored cities."""
    c = F.col("city_param")
    return F.when(c.isNotNull() & (c != ""), place_key(c)).otherwise(c)


JSON_KEYS = ["brewery_type", "city", "brewery_count", "transaction_date", "state_province"]


def json_object(columns: Sequence[str] = JSON_KEYS) -> Column:
    """A JSON object of the columns, every value a string or an explicit null."""
    s = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    return F.to_json(s, {"ignoreNullFields": "false"})


def json_responses(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per request: status 200 and a JSON array body of its answer rows.

    A request's answer is at most 100 rows, so gathering it into one array
    is bounded.
    """
    objects = answers.select(
        "request_id",
        F.struct(*[F.col(c).cast("string").alias(c) for c in JSON_KEYS]).alias("obj"),
    )
    bodies = objects.groupBy("request_id").agg(F.collect_list("obj").alias("objs"))
    return (
        requests.select("request_id")
        .join(bodies, "request_id", "left")
        .select(
            "request_id",
            F.lit(200).alias("status_code"),
            F.to_json(F.coalesce(F.col("objs"), F.array().cast(bodies.schema["objs"].dataType)), {"ignoreNullFields": "false"}).alias("body"),
        )
    )


def match_totals(counts: DataFrame) -> DataFrame:
    """How many count rows and venues a lookup finds, for every combination of
    parameters that finds any: `date` and `city`, empty where not given."""
    sets = [["transaction_date", "city"], ["transaction_date"], ["city"], []]
    totals = counts.groupingSets(sets, "transaction_date", "city").agg(
        F.count("*").alias("groups"), F.sum("brewery_count").alias("venues"), F.grouping("transaction_date").alias("any_date"), F.grouping("city").alias("any_city")
    )
    # A stored null or empty value cannot be asked for.
    asked = ((F.col("any_date") == 1) | (F.col("transaction_date") != "")) & ((F.col("any_city") == 1) | (F.col("city") != ""))
    return totals.where(asked).select(
        F.coalesce("transaction_date", F.lit("")).alias("date"), F.coalesce("city", F.lit("")).alias("city"), "groups", "venues"
    )


def lookup_outcomes(requests: DataFrame, counts: DataFrame, n: int = LOOKUP_LIMIT) -> DataFrame:
    """What became of every request (request_id, date_param, city_param): the
    count rows and venues that match in all, and the outcome, the first of

    - cut: more than `n` rows match, so the answer is not complete
    - answered: some match
    - bad_date: the date is not a real one written yyyy-MM-dd
    - no_such_day: nothing is published for that day
    - misspelled: the city would match without white space, capitals and accents
    - no_such_city

    The totals of every possible lookup are stored once, so a request reads at
    most one row for each question asked about it.
    """
    totals = materialize(match_totals(counts))
    date = F.coalesce("date_param", F.lit(""))
    rows = requests.select(
        "request_id", date.alias("date"), F.coalesce("city_param", F.lit("")).alias("city"), place_key(F.trim("city_param", F.lit(WHITE_SPACE))).alias("folded")
    )
    days = totals.where("date != '' and city = ''").select("date", F.lit(True).alias("has_day"))
    folded = totals.where("city != ''").select("date", F.col("city").alias("folded"), F.lit(True).alias("has_folded"))
    found = rows.join(totals, ["date", "city"], "left").join(days, "date", "left").join(folded, ["date", "folded"], "left")
    real = F.coalesce(F.date_format(F.try_to_date("date", "yyyy-MM-dd"), "yyyy-MM-dd") == F.col("date"), F.lit(False))
    groups = F.coalesce("groups", F.lit(0))
    outcome = (
        F.when(groups > n, "cut")
        .when(groups > 0, "answered")
        .when((F.col("date") != "") & ~real, "bad_date")
        .when((F.col("date") != "") & F.col("has_day").isNull(), "no_such_day")
        .when(F.col("has_folded"), "misspelled")
        .otherwise("no_such_city")
    )
    return found.select("request_id", groups.alias("groups"), F.coalesce("venues", F.lit(0)).alias("venues"), outcome.alias("outcome"))
