"""Landing files with different headers, constant measures, folding and slice writes."""

from __future__ import annotations

import os
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stay_analytics.functions.numeric import pearson
from stay_analytics.functions.text import fold_accents
from stay_analytics.plans import batch
from stay_analytics.sources.gold import read_gold
from stay_analytics.sources.tables import read_table


def write_landing(spark, source: str, root: str) -> None:
    """The raw tables as CSV, each in two files with the columns the other way round."""
    for table in batch.RAW_TABLES:
        df = read_table(spark, source, table)
        text = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in df.columns])
        for half, columns in enumerate((df.columns, df.columns[::-1])):
            part = text.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == half).select(*columns).coalesce(1)
            part.write.mode("append").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{root}/{table}")


def test_csv_run_equals_parquet_run(spark, sf001, tmp_path):
    write_landing(spark, sf001, f"{tmp_path}/landing")
    rows = lambda df: {r.city: r.asDict(recursive=True) for r in df.collect()}
    got = rows(batch.csv_investment_run(spark, f"{tmp_path}/landing", out_dir=f"{tmp_path}/csv"))
    want = rows(batch.batch_investment_run(spark, sf001, out_dir=f"{tmp_path}/parquet"))
    assert got == want and len(want) > 1
    # The raw flag "NA" is null in CSV and no superhost in Parquet.
    silver = lambda kind, table: spark.read.parquet(f"{tmp_path}/{kind}/silver/{table}").drop("is_superhost")
    for table in ("prices", "location", "host", "details", "ads"):
        assert silver("csv", table).exceptAll(silver("parquet", table)).isEmpty()
    # One market alone gives its row of the whole run.
    city = min(want)
    assert rows(batch.batch_investment_run(spark, sf001, out_dir=f"{tmp_path}/one", cities=[city])) == {city: want[city]}


HOSTS = "owner_id,is_superhost,host_snapshot_date,listings_count,ingested_at\n"


def test_constant_side_has_no_correlation_across_partitions(spark):
    df = spark.range(0, 142, numPartitions=2).select(F.rand(5).alias("y"), F.lit(4.7).alias("x"))
    assert df.agg(pearson(F.col("y"), F.col("x"))).first()[0] is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=40), min_size=200, max_size=200))
def test_folding_equals_unicode_decomposition(spark, texts):
    want = ["".join(c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c)) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    assert [r[0] for r in df.orderBy("i").select(fold_accents(F.col("t"))).collect()] == want


def test_replacing_a_slice_leaves_other_files_alone(spark, sf001, tmp_path):
    out = str(tmp_path)
    table = batch.overwrite_market_weeks(spark, sf001, out_dir=out)
    before = {str(p): p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    whole = table.count()
    one = table.select("city", "week_start").distinct().orderBy("city", "week_start").limit(1).collect()[0]
    batch.overwrite_market_weeks(spark, sf001, spark.createDataFrame([one]), out_dir=out)
    after = {str(p): p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    changed = {os.path.dirname(p) for p in before.keys() ^ after.keys()}
    assert len(changed) == 1 and f"city={one.city}" in changed.pop()
    assert read_gold(spark, f"{out}/market_metrics").count() == whole
