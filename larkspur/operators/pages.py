"""Landed page attempts -> accepted pages -> the walk of each feed day -> records.

A feed day's listing is fetched page by page.  Every HTTP attempt is landed as a row
``(feed_id, day, page, fetched_at, http_status, body)``.  The operators here:

* ``resolve_pages``: one row per page with any attempt; the accepted body is the one of
  its latest 200 attempt, exact copies of an attempt count once.
* ``classify_pages``: what the walk does at each page (go on, stop, or fail).
* ``walk_days``: per feed day, where the walk ends and whether it is complete.
* ``unnest_records``: the records of complete feed days, in arrival order.

Plan shape: the only wide shuffle over page bodies is the one that groups attempts by
page.  The walk runs on small per-page facts (no bodies) with partial aggregation, so a
hot day does not pile into one task; its one-row-per-feed-day result is joined back by a
size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import truthy
from ..runtime import persist

PAGE_KEY = ["feed_id", "day", "page"]
DAY_KEY = ["feed_id", "day"]
RECORD_KEY = ["feed_id", "day", "page", "pos"]

# What the walk does at a page.
MORE = "more"  # emits its rows and goes on to the next page
END = "end"  # emits its rows and stops (has_more is falsy)
EMPTY = "empty"  # data missing, null, not a list or empty: stops before emitting
GAVE_UP = "gave_up"  # attempts exist, none with status 200
NOT_JSON = "not_json"  # the accepted body is not a JSON object

COMPLETE = "complete"
MISSING_PAGE = "missing_page"


def _ok(status: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False))


def resolve_pages(attempts: DataFrame, run: tuple[str, ...] = (), clustered: bool = False) -> DataFrame:
    """One row per (feed_id, day, page) that has any attempt.

    With ``run``, columns that tell loads apart, each load resolves its own attempts.  Pages
    ``clustered`` by their key, as ``sources.landing`` stores them, need no shuffle.

    Columns: key, ``attempts`` (distinct attempt rows), ``failed`` (those whose status is
    not 200, a NULL status included), ``has_ok``, and ``fetched_at``/``body`` of the
    accepted attempt: the 200 attempt with the latest ``fetched_at`` (ties broken by the
    greater body so the choice is deterministic).  Both are NULL when no attempt succeeded.
    """
    key = [*run, *PAGE_KEY]
    ok = _ok(F.col("http_status"))
    # Copies are told by a digest, so bodies aren't sorted or compared, and only the accepted one of a page is held.
    attempt = F.struct("fetched_at", "http_status", F.sha2("body", 256).alias("digest"))
    resolved = (attempts if clustered else attempts.repartition(*key)).groupBy(*key).agg(
        F.collect_set(attempt).alias("distinct"),
        F.max(F.when(ok, F.struct("fetched_at", "body"))).alias("accepted"),
    )
    failed = F.filter("distinct", lambda attempt: ~_ok(attempt["http_status"]))
    resolved = resolved.withColumns({"attempts": F.size("distinct"), "failed": F.size(failed)})
    return resolved.select(
        *key,
        "attempts",
        "failed",
        F.col("accepted").isNotNull().alias("has_ok"),
        F.col("accepted.fetched_at").alias("fetched_at"),
        F.col("accepted.body").alias("body"),
    )


def accepted_pages(resolved: DataFrame) -> DataFrame:
    """The pages that have an accepted body, as stored (not parsed)."""
    return resolved.filter("has_ok").select(*PAGE_KEY, "fetched_at", "attempts", "body")


# NaN and infinities as bare words, which JSON doesn't have but common writers send.  A match goes on where
# the last one ended and takes strings whole, so the same words inside a text are left alone.
BARE_NUMBER = r'''\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!Infinity))*+)(NaN|-?Infinity)'''


def _parsed_body(body: Column, path: str = "", kind: str = "variant") -> Column:
    """What is at ``path`` in the body, as ``kind``; NULL unless the whole text is one JSON value.

    Parsing it as the only element of a list refuses text after the value.  A body that fails
    is read again with bare ``NaN`` and infinities as strings, so that they spoil their record
    and not the feed day.  The last of repeated keys counts (see ``FeedWalk``).
    """
    def parse(text: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))

    whole = F.coalesce(parse(body), parse(F.regexp_replace(body, BARE_NUMBER, '$1"$2"')))
    # In a list of its own, so that both conditions see it and it's parsed once.
    found = F.transform(F.array(whole), lambda v: F.when(F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, f"$[0]{path}", kind)))
    return found[0]


def page_data(body: Column) -> Column:
    """The body's ``data`` list as ``array<variant>``; NULL when it is not a list."""
    return _parsed_body(body, ".data", "array<variant>")


def classify_pages(resolved: DataFrame) -> DataFrame:
    """Add ``kind`` (what the walk does at the page) and ``rows`` (elements in data).

    The body is parsed once into a column first; the rules then read that column, so
    the parse is not repeated inside each conditional branch.
    """
    parsed = resolved.withColumn("_v", _parsed_body(F.col("body")))
    v = F.col("_v")
    facts = parsed.select(
        *resolved.columns,
        (v.isNotNull() & F.col("body").rlike(r"^\s*\{")).alias("_object"),
        F.size(F.try_variant_get(v, "$.data", "array<variant>")).alias("_rows"),
        truthy(F.try_variant_get(v, "$.has_more", "variant")).alias("_more"),
    )
    kind = (
        F.when(~F.col("has_ok"), F.lit(GAVE_UP))
        .when(~F.col("_object"), F.lit(NOT_JSON))
        .when(F.coalesce(F.col("_rows"), F.lit(-1)) <= 0, F.lit(EMPTY))
        .when(F.col("_more"), F.lit(MORE))
        .otherwise(F.lit(END))
    )
    return facts.select(
        *resolved.columns,
        kind.alias("kind"),
        F.when(kind.isin(MORE, END), F.col("_rows")).alias("rows"),
    )


def walk_days(pages: DataFrame, run: tuple[str, ...] = ()) -> DataFrame:
    """Per feed day: how the walk over pages 1, 2, ... ends.

    ``pages`` is ``classify_pages`` output.  Returns ``feed_id, day, status,
    pages_landed, stop_page`` where status is ``complete`` or the problem at the first
    page the walk needs but cannot use: ``gave_up``, ``missing_page`` or ``not_json``.
    """
    key = [*run, *DAY_KEY]
    facts = pages.select(*key, "page", "kind")
    walked = facts.filter(F.col("page") >= 1)
    # The first page at which the walk does not go on.
    first_stop = walked.groupBy(*key).agg(
        F.min(F.when(F.col("kind") != MORE, F.col("page"))).alias("term")
    )
    landed = facts.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("pages_landed"))
    # The walk reaches `term` only if every page before it was landed.
    reach = (
        walked.join(first_stop, key)
        .groupBy(*key)
        .agg(
            F.max("term").alias("term"),
            F.count_if(F.col("page") < F.col("term")).alias("before"),
            F.max(F.when(F.col("page") == F.col("term"), F.col("kind"))).alias("term_kind"),
        )
    )
    term, before, term_kind = F.col("term"), F.col("before"), F.col("term_kind")
    status = (
        F.when(term.isNull() | (before != term - 1), F.lit(MISSING_PAGE))
        .when(term_kind.isin(GAVE_UP, NOT_JSON), term_kind)
        .otherwise(F.lit(COMPLETE))
    )
    return (
        landed.join(reach, key, "left")
        .select(
            *key,
            F.coalesce(status, F.lit(MISSING_PAGE)).alias("status"),
            "pages_landed",
            F.when(status == COMPLETE, term).cast("int").alias("stop_page"),
        )
    )


def emitted_pages(pages: DataFrame, walk: DataFrame, run: tuple[str, ...] = ()) -> DataFrame:
    """The pages of complete feed days that the walk emits records from."""
    key = [*run, *DAY_KEY]
    complete = walk.filter(F.col("status") == COMPLETE).select(*key, "stop_page")
    return (
        pages.join(complete, key)
        .filter(
            (F.col("page") >= 1)
            & (F.col("page") <= F.col("stop_page"))
            & F.col("kind").isin(MORE, END)
        )
        .drop("stop_page")
    )


def unnest_records(emitted: DataFrame, run: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each emitted page's data list.

    Columns: ``feed_id, day, page, pos`` (0-based index in data), ``rec`` (the element as
    a variant) and ``fetched_at`` of the page.
    """
    return emitted.select(
        *run,
        *PAGE_KEY,
        "fetched_at",
        F.posexplode(page_data(F.col("body"))).alias("pos", "rec"),
    ).select(*run, *RECORD_KEY, "rec", "fetched_at")


def record_text(rec: Column) -> Column:
    """A record's JSON text."""
    return F.to_json(rec)


class FeedWalk:
    """The page walk of a set of landed attempts, computed once and shared.

    ``pages`` (classified, persisted), ``walk`` (per feed day) and ``records`` (of
    complete feed days) are lazily built DataFrames over one resolution of attempts.
    ``run`` names columns that tell loads apart; each walks its feed days on its own.  Reports
    that need no records leave ``bodies`` out, so only facts about pages are kept.
    """

    def __init__(self, attempts: DataFrame, run: tuple[str, ...] = (), bodies: bool = True):
        # Of keys that an object repeats the last counts, as in most JSON readers.
        attempts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        # The rules of typing make one method that is too long for Java to compile; with this they run in shorter ones.
        attempts.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
        self.day_key = [*run, *DAY_KEY]
        classified = classify_pages(resolve_pages(attempts, run))
        self.pages = persist(classified if bodies else classified.drop("body"))
        self.walk = persist(walk_days(self.pages, run))
        if bodies:
            self.records = unnest_records(emitted_pages(self.pages, self.walk, run), run)

    def complete_days(self) -> DataFrame:
        return self.walk.filter(F.col("status") == COMPLETE).select(*self.day_key)


def unnest_record_texts(emitted: DataFrame) -> DataFrame:
    """One row per element of each emitted page's data list, with its JSON text.

    The text is the element as written (key order, ``12.0``), taken from the JSON
    reader; a string element, which that reader hands back unquoted, is rendered from
    its parsed value instead.
    """
    raw = F.from_json(F.col("body"), "struct<data: array<string>>")["data"]
    zipped = F.arrays_zip(page_data(F.col("body")).alias("v"), raw.alias("raw"))
    exploded = emitted.select(*PAGE_KEY, F.posexplode(zipped).alias("pos", "e"))
    v, text = F.col("e.v"), F.col("e.raw")
    is_string = F.schema_of_variant(v) == "STRING"
    record = F.when(is_string | text.isNull(), record_text(v)).otherwise(text)
    return exploded.select(*RECORD_KEY, record.alias("record"))


def page_unnest(attempts: DataFrame) -> DataFrame:
    """Records of complete feed days with their JSON text, in arrival order."""
    fw = FeedWalk(attempts)
    return unnest_record_texts(emitted_pages(fw.pages, fw.walk))


def day_completeness(attempts: DataFrame) -> DataFrame:
    """Per landed feed day: complete or why not, pages landed and the stop page."""
    return FeedWalk(attempts, bodies=False).walk


def received_counts(feed: FeedWalk) -> DataFrame:
    """``received``, the number of records, of every complete feed day."""
    counts = emitted_pages(feed.pages, feed.walk).groupBy(*DAY_KEY).agg(F.sum("rows").alias("n"))
    return feed.complete_days().join(counts, DAY_KEY, "left").select(*DAY_KEY, F.coalesce("n", F.lit(0)).cast("long").alias("received"))


def page_row_counts(attempts: DataFrame) -> DataFrame:
    """The number of records in each page the walk emits from, on complete days."""
    fw = FeedWalk(attempts, bodies=False)
    return emitted_pages(fw.pages, fw.walk).select(*PAGE_KEY, F.col("rows").cast("int"))


def _digested(attempts: DataFrame) -> DataFrame:
    """Attempts with a digest for a body, for reports that only compare bodies: less is shuffled."""
    return attempts.withColumn("body", F.sha2("body", 256))


def fetch_retry_summary(attempts: DataFrame) -> DataFrame:
    """Per feed day: pages, attempts, failures, retried and given-up pages."""
    per_page = resolve_pages(_digested(attempts))
    return per_page.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("failed").cast("long").alias("failed"),
        F.count_if(F.col("failed") > 0).cast("int").alias("retried_pages"),
        F.count_if(~F.col("has_ok")).cast("int").alias("given_up_pages"),
        F.max("attempts").cast("int").alias("max_attempts"),
    )


def conflicting_page_landings(attempts: DataFrame) -> DataFrame:
    """Pages whose successful attempts carry two or more different bodies."""
    ok = _digested(attempts.filter(_ok(F.col("http_status")))).repartition(*PAGE_KEY)
    per_body = ok.groupBy(*PAGE_KEY, "body").agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
    )
    return (
        per_body.groupBy(*PAGE_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("bodies"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(F.col("bodies") >= 2)
    )


# Reference SQL (DuckDB) of the page-level reports, for tests.
ACCEPTED_PAGES_SQL = """
WITH a AS (SELECT DISTINCT * FROM order_pages)
SELECT feed_id, day, page,
  max(fetched_at) FILTER (WHERE http_status = 200) AS fetched_at,
  CAST(count(*) AS INTEGER) AS attempts,
  arg_max(body, (fetched_at, body)) FILTER (WHERE http_status = 200) AS body
FROM a GROUP BY feed_id, day, page
HAVING count(*) FILTER (WHERE http_status = 200) > 0
"""

FETCH_RETRY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM order_pages),
p AS (
  SELECT feed_id, day, page, count(*) AS attempts,
    count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
    count(*) FILTER (WHERE http_status = 200) AS ok
  FROM a GROUP BY feed_id, day, page
)
SELECT feed_id, day, CAST(count(*) AS INTEGER) AS pages, sum(attempts) AS attempts,
  sum(failed) AS failed, CAST(count(*) FILTER (WHERE failed > 0) AS INTEGER) AS retried_pages,
  CAST(count(*) FILTER (WHERE ok = 0) AS INTEGER) AS given_up_pages,
  CAST(max(attempts) AS INTEGER) AS max_attempts
FROM p GROUP BY feed_id, day
"""

CONFLICTING_LANDINGS_SQL = """
SELECT feed_id, day, page, CAST(count(DISTINCT body) AS INTEGER) AS bodies,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM order_pages WHERE http_status = 200
GROUP BY feed_id, day, page HAVING count(DISTINCT body) >= 2
"""
