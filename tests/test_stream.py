import datetime as dt

from fixtures import AS_OF, forecast_sales

from shelfcast.streaming.activity_stream import run_activity_stream


def _expected():
    return {1: (30, 105.0), 2: (19, 14.0), 3: (20, 40.0)}


def test_stream_restart_neither_loses_nor_doubles(spark, workdir, database):
    rows = forecast_sales(spark)
    source = f"{workdir}/arrivals"
    checkpoint = f"{workdir}/stream-checkpoint"
    table = f"{database}.activity"
    half = rows.filter("product_id = 1")
    half.coalesce(1).write.mode("append").parquet(source)
    first = {r[0]: (r[1], r[2]) for r in run_activity_stream(spark, source, checkpoint, table, AS_OF).collect()}
    assert first == {1: (30, 105.0)}
    rows.filter("product_id <> 1").coalesce(1).write.mode("append").parquet(source)
    second = {r[0]: (r[1], r[2]) for r in run_activity_stream(spark, source, checkpoint, table, AS_OF).collect()}
    assert second == _expected()
    third = {r[0]: (r[1], r[2]) for r in run_activity_stream(spark, source, checkpoint, table, AS_OF).collect()}
    assert third == _expected()


def test_late_rows_still_count(spark, workdir, database):
    rows = forecast_sales(spark)
    source = f"{workdir}/arrivals"
    rows.filter("product_id = 2").coalesce(1).write.mode("append").parquet(source)
    late = spark.createDataFrame(
        [(2, 3.0, "2024-03-01 00:00:00", 0, dt.datetime(2024, 3, 22, 9, 0))], rows.schema
    )
    late.write.mode("append").parquet(source)
    got = {r[0]: (r[1], r[2]) for r in
           run_activity_stream(spark, source, f"{workdir}/ck", f"{database}.activity", AS_OF).collect()}
    assert got == {2: (20, 14.0)}
