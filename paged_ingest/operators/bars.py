"""Jobs that keep stored daily bars complete and current.

A bar is one security (``ts_code``) on one trading day (``trade_date``). Bars land repeatedly: later
landings correct earlier ones, and pulls may carry only some of the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import OK, page_text, with_envelope
from paged_ingest.operators.attempts import with_bodies
from paged_ingest.operators.frames import daily_bars_latest
from paged_ingest.operators.pages import DAILY_SCHEMA, complete_chunk_pages, decoded_rows

KEY = ["ts_code", "trade_date"]
PRICES = ["open", "high", "low", "close", "vol"]
# What decides between rows that landed at the same time: the greatest counts, nulls last.
TIE_ORDER = ["close", "vol", "open", "high", "low"]
VERSIONED = ["open", "high", "low", "close", "pre_close", "vol", "amount"]


def fresh_bars(responses: DataFrame, runs: DataFrame, api_name: str = "daily") -> DataFrame:
    """Bars decoded from the landed replies of complete chunks, each with its reply's ``landed_at`` and the
    ``fields`` that the reply carried."""
    scoped = responses.filter(F.col("api_name") == api_name)
    pages, _ = complete_chunk_pages(scoped, runs)
    bodies = with_bodies(pages.select("attempt_id", "first_pos", "landed_at", "fields"), scoped)
    return decoded_rows(bodies, DAILY_SCHEMA, keep=("landed_at", "fields")).drop("pos")


def merge_fresh_bars(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per bar of both tables, column by column: each value comes from the latest row that carries its
    column, so a pull of few fields wipes nothing. ``landed_at`` and ``source`` ('stored' or 'fresh') are
    those of the latest row of all.

    Stored rows carry every column, fresh ones those among ``fields``. All columns of a bar are chosen in one
    aggregation by its key. Merging the same fresh rows again changes nothing.
    """
    columns = [*KEY, *PRICES, "landed_at"]
    both = (stored.select(*columns, F.lit(1).alias("kept"), F.lit(None).cast("array<string>").alias("fields"))
            .union(fresh.select(*columns, F.lit(0), "fields")))
    order = F.struct("landed_at", *TIE_ORDER, "kept")

    def latest(column: str) -> F.Column:
        carried = F.col("fields").isNull() | F.array_contains("fields", column)
        return F.max_by(F.struct(column), F.when(carried, order)).getField(column).alias(column)

    return (both.groupBy(*KEY).agg(*[latest(c) for c in PRICES], F.max(order).alias("_first"))
            .select(*KEY, *PRICES, "_first.landed_at",
                    F.when(F.col("_first.kept") == 1, F.lit("stored")).otherwise(F.lit("fresh")).alias("source")))


def missing_day_runs(securities: DataFrame, held: DataFrame, traded: DataFrame | None = None) -> DataFrame:
    """Runs of trading days on which listed securities lack bars: ``ts_code``, ``start_date``, ``end_date`` and
    ``n_days``.

    Trading days are the dates of ``traded`` (of ``held`` by default). They are numbered, and each held day of a
    security is compared with its next one: a step of more than 1 is a gap. So the cost follows
    the bars held, not the securities times the days.
    """
    listed = securities.where("list_status = 'L'").select("ts_code", "list_date")
    days = (held if traded is None else traded).select(F.col("trade_date").alias("date")).distinct()
    dates = (days.withColumn("day", F.lit(1)).union(listed.select("list_date", F.lit(0)))
             .groupBy("date").agg(F.max("day").alias("day")))
    # One row per calendar date, so one task numbers them.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("no", F.coalesce(F.sum("day").over(earlier), F.lit(0))).checkpoint()
    traded_days = dates.where("day = 1").select("date", "no")
    total = traded_days.count()
    starts = listed.join(dates, listed["list_date"] == dates["date"]).select("ts_code", F.col("no").alias("first"))
    present = (held.select("ts_code", F.col("trade_date").alias("date")).distinct().join(traded_days, "date")
               .join(starts, "ts_code").where("no >= first").select("ts_code", "no"))
    edges = starts.select("ts_code", F.explode(F.array(F.col("first") - 1, F.lit(total).cast("bigint"))).alias("no"))
    steps = present.union(edges).withColumn("next", F.lead("no").over(Window.partitionBy("ts_code").orderBy("no")))
    gaps = steps.where("next > no + 1").select("ts_code", (F.col("no") + 1).alias("low"), (F.col("next") - 1).alias("high"))
    return (gaps.join(traded_days.select(F.col("no").alias("low"), F.col("date").alias("start_date")), "low")
            .join(traded_days.select(F.col("no").alias("high"), F.col("date").alias("end_date")), "high")
            .select("ts_code", "start_date", "end_date", (F.col("high") - F.col("low") + 1).alias("n_days")))


def days_of_runs(runs: DataFrame, traded: DataFrame) -> DataFrame:
    """The single trading days (``ts_code``, ``trade_date``) of the runs that :func:`missing_day_runs` found."""
    dates = traded.select(F.col("trade_date").alias("date")).distinct()
    # One row per calendar date, so one task numbers them.
    dates = dates.withColumn("no", F.row_number().over(Window.orderBy("date"))).checkpoint()
    return (runs.join(dates.select(F.col("date").alias("start_date"), F.col("no").alias("low")), "start_date")
            .select("ts_code", F.explode(F.sequence("low", F.col("low") + F.col("n_days").cast("int") - 1)).alias("no"))
            .join(dates, "no").select("ts_code", F.col("date").alias("trade_date")))


def bar_versions(bars: DataFrame) -> DataFrame:
    """Every version of each bar with the time it was current: ``valid_from`` up to, not including, ``valid_to``.
    A landing that repeats the values before it goes on with their version."""
    order = ["close", "vol", "open", "high", "low", "pre_close", "amount"]
    seen = bars.groupBy(*KEY, "landed_at").agg(F.max(F.struct(*order)).alias("v"))
    w = Window.partitionBy(*KEY).orderBy("landed_at")
    starts = seen.withColumn("before", F.lag("v").over(w)).where(F.col("before").isNull() | ~F.col("v").eqNullSafe(F.col("before")))
    return starts.select(*KEY, F.row_number().over(w).alias("version"), *[F.col(f"v.{c}").alias(c) for c in VERSIONED],
                         F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(w).alias("valid_to"))


def notices(responses: DataFrame) -> DataFrame:
    """The latest titled notice of each security and date, from the pages of any endpoint that has them."""
    page = with_envelope(responses).filter(F.col("class") == OK).select("api_name", page_text(F.col("body")).alias("_p"))
    rows = page.select("api_name", F.col("_p.data.fields").alias("_f"), F.explode("_p.data.items").alias("_i"))
    cells = {c: F.get("_i", F.array_position("_f", F.lit(c)) - 1).alias(c) for c in ("ts_code", "ann_date", "title")}
    # A page that landed twice repeats its notices, which a maximum doesn't notice.
    return (rows.select("api_name", *cells.values()).dropna(subset=list(cells))
            .groupBy("ts_code", "ann_date").agg(F.max(F.struct("title", "api_name")).alias("notice")))


def research_panel(bars: DataFrame, securities: DataFrame, responses: DataFrame) -> DataFrame:
    """Each current bar with its security and the latest notice dated before its day.

    Bars and notices of a security pass through one window in date order, a day's bar before its notices, so
    that nothing of the same or a later day shows."""
    current = daily_bars_latest(bars).select("ts_code", F.col("trade_date").alias("date"), F.lit(0).alias("later"), "close",
                                             F.lit(None).cast("struct<ann_date:string,title:string,api_name:string>").alias("n"))
    told = notices(responses).select("ts_code", F.col("ann_date").alias("date"), F.lit(1), F.lit(None).cast("double"),
                                     F.struct("ann_date", "notice.title", "notice.api_name"))
    known = F.last("n", ignorenulls=True).over(Window.partitionBy("ts_code").orderBy("date", "later"))
    return (current.union(told).withColumn("n", known).where("later = 0")
            .join(securities.select("ts_code", "name", "industry"), "ts_code", "left")
            .select("ts_code", F.col("date").alias("trade_date"), "close", "name", "industry", "n.ann_date", "n.title", "n.api_name"))
