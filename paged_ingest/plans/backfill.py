"""Completing a stored bar table: only the days that listed securities lack are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.operators.attempts import with_bodies
from paged_ingest.operators.bars import KEY, days_of_runs, missing_day_runs
from paged_ingest.operators.pages import DAILY_SCHEMA, assemble, chunk_completion, decoded_rows, shared_facts
from paged_ingest.plans.versions import current_folder, read_current, replace_table
from paged_ingest.sources.request_scan import fetch_replies


def complete_bars(held: DataFrame, securities: DataFrame, traded: DataFrame, root: str, transport: str,
                  transport_options: dict | None, fields: str, *, api_name: str = "daily", **scan) -> None:
    """Add the bars of every missing day to the table at ``<root>/bars``, which starts as ``held`` and tells the
    ``source`` ('held' or 'fetched') of each row. Rows that are there never change.

    ``traded`` has the ``trade_date`` of all trading days. Each run of missing days is one request. Days for which the
    service has no bars are recorded in ``<root>/no_bars`` and not asked for again. Runs that fail to
    be fetched are neither added nor recorded, so a later run asks for them. ``scan`` goes to ``fetch_replies``.
    """
    spark = held.sparkSession
    if current_folder(spark, f"{root}/bars") is None:
        replace_table(held.withColumn("source", F.lit("held")), f"{root}/bars")
        replace_table(held.select(*KEY).limit(0), f"{root}/no_bars")
    table, empty = read_current(spark, f"{root}/bars"), read_current(spark, f"{root}/no_bars")
    gaps = missing_day_runs(securities, table.select(*KEY).union(empty), traded)
    params = F.create_map(F.lit("ts_code"), F.col("ts_code"), F.lit("start_date"), F.col("start_date"),
                          F.lit("end_date"), F.col("end_date"))
    requests = gaps.select(F.monotonically_increasing_id().alias("chunk_id"), F.lit(api_name).alias("api_name"),
                           F.lit(fields).alias("fields"), params.alias("params"), *gaps.columns).checkpoint()
    if not requests.limit(1).count():
        return
    log = fetch_replies(requests, transport, transport_options, run_id=1, **scan).checkpoint()
    facts = shared_facts(log)
    done = chunk_completion(facts).where("complete").select("chunk_id")
    pages = assemble(facts).where("kept").join(done, "chunk_id", "left_semi").select("attempt_id", "chunk_id", "first_pos")
    rows = decoded_rows(with_bodies(pages, log), DAILY_SCHEMA).drop("chunk_id", "pos").checkpoint()
    asked = days_of_runs(requests.join(done, "chunk_id"), traded)
    without = asked.select(*KEY).join(rows.select(*KEY).distinct(), KEY, "left_anti")
    if without.limit(1).count():
        replace_table(empty.union(without), f"{root}/no_bars")
    if rows.limit(1).count():
        replace_table(table.unionByName(rows.withColumn("source", F.lit("fetched"))), f"{root}/bars")
