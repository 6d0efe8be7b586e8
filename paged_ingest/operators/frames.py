"""Operators on landed result tables: the parameters of a scan (fields,
equality, key lists, date ranges, offset and limit) applied to a table, and the
table steps users run after a pull (batching keys, combining batches,
counting, keeping the current version of corrected rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The order in which the daily endpoint serves its rows.
DAILY_SERVICE_ORDER = ["ts_code", "trade_date", "landed_at", "open", "high", "low", "close", "vol"]
DAILY_FIELDS = ["ts_code", "trade_date", "open", "high", "low", "close", "vol"]


def parse_field_list(fields: str | None) -> list[str]:
    """A comma-separated field list, split and trimmed; empty means all."""
    if fields is None:
        return []
    return [f.strip() for f in fields.split(",") if f.strip()]


def project_fields(df: DataFrame, fields: str | None) -> DataFrame:
    """Columns named by a comma-separated list, in list order. Names are
    case-sensitive; an unknown name is an error."""
    names = parse_field_list(fields)
    if not names:
        return df
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown fields: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def filter_equals(df: DataFrame, params: dict[str, str]) -> DataFrame:
    """Rows where every named column equals its value (ANDed; null never matches)."""
    cond = F.lit(True)
    for key, value in params.items():
        cond = cond & (F.col(key) == F.lit(value))
    return df.filter(cond)


def split_key_list(keys: F.Column) -> F.Column:
    """A comma-joined key list as an array of trimmed, non-empty keys."""
    return F.filter(F.transform(F.split(keys, ","), lambda k: F.trim(k)), lambda k: k != "")


def filter_key_list(df: DataFrame, column: str, keys) -> DataFrame:
    """Rows whose ``column`` is one of ``keys``: a comma-joined string, or a
    DataFrame whose first column holds comma-joined key lists. A table of keys
    is applied as a semi join, so no row is repeated because of a key."""
    if isinstance(keys, str):
        items = [k.strip() for k in keys.split(",") if k.strip()]
        return df.filter(F.col(column).isin(items))
    key_col = keys.columns[0]
    k = (keys.select(F.explode(split_key_list(F.col(key_col))).alias("_key")).distinct())
    return df.join(k, df[column] == k["_key"], "left_semi")


def filter_date_range(df: DataFrame, start: str | None, end: str | None,
                      column: str = "trade_date") -> DataFrame:
    """Rows whose yyyyMMdd date lies in [start, end]; either end may be open.
    Dates compare as strings, which Parquet min/max statistics can prune."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.filter(cond)


def _asc(cols: list[str]) -> list[F.Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def slice_rows(df: DataFrame, order: list[str], offset: int, limit: int) -> DataFrame:
    """Rows at positions [offset, offset + limit) of the ascending order
    (nulls first), with their position ``pos``. However deep the slice, its rows
    stay spread over the tasks that ranked them."""
    return global_rank(df, order, "pos").filter((F.col("pos") >= offset) & (F.col("pos") < offset + limit))


def global_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add a 0-based position in the ascending order (nulls first) without a
    single-partition window.

    Rows are range-partitioned on the order; each range numbers its rows, and
    the offset of a range is the total count of the ranges before it (a table
    with one row per range, broadcast back). The ranged frame is checkpointed
    so that both uses see the same ranges.
    """
    ranged = (df.repartitionByRange(*_asc(order))
              .withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*_asc(order))) - 1)
    local = local.checkpoint()
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"))
    return (local.join(F.broadcast(starts), "_range")
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_start"))


def batch_keys(keys: DataFrame, key: str, size: int) -> DataFrame:
    """Cut the ascending keys into batches of ``size`` and comma-join each.
    Each batch is an aggregate of at most ``size`` keys."""
    ranked = global_rank(keys.select(key), [key]).withColumn("batch_no", F.floor(F.col("rank") / size))
    return (ranked.groupBy("batch_no").agg(
                F.array_sort(F.collect_list(F.struct("rank", key))).alias("_b"))
            .select(F.col("batch_no").cast("bigint").alias("batch_no"),
                    F.array_join(F.transform("_b", lambda x: x[key]), ",").alias("codes"),
                    F.size("_b").cast("int").alias("n_codes")))


def union_batches(batches: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; a column a
    batch lacks is null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key, plus a total row whose key is null (0 for an empty
    table). The total adds up the counts, not the rows."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return counts.union(total.select(F.lit(None).cast(df.schema[key].dataType), "n"))


def fetch_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` appears in ``keys`` (semi join: never repeated)."""
    return df.join(keys.select(key).distinct(), key, "left_semi")


def latest_versions(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), collapsed
    with a partial aggregation (max_by) rather than a sort of every key."""
    cols = [c for c in df.columns]
    rank = F.struct(*[x for c in order for x in (F.col(c).isNotNull(), F.col(c))])
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_r"))
            .select("_r.*"))


def daily_bars_latest(daily_bars: DataFrame) -> DataFrame:
    """The current bar per code and day: the latest landing corrects earlier
    ones; ties go to the greatest close, then greatest vol."""
    return latest_versions(daily_bars, ["ts_code", "trade_date"], ["landed_at", "close", "vol"])


def listed_daily_in_batches(securities: DataFrame, daily_bars: DataFrame, batch_size: int = 3,
                            start: str = "20240101", end: str = "20240331") -> DataFrame:
    """Listed codes in batches, their bars in a date range, rows per code."""
    keys = securities.filter(F.col("list_status") == "L").select("ts_code").distinct()
    ranked = global_rank(keys, ["ts_code"]).select(
        "ts_code", F.floor(F.col("rank") / batch_size).cast("bigint").alias("batch_no"))
    bars = filter_date_range(daily_bars.select("ts_code", "trade_date"), start, end)
    return (bars.join(ranked, "ts_code")
            .groupBy("ts_code", "batch_no").agg(F.count(F.lit(1)).alias("n_rows")))
