"""The forecast history on hand-worked report rows."""

import datetime as dt

from fixtures import LOADED

from shelfcast.plans.history import forecast_history_job
from shelfcast.sources.tables import PRODUCT_SCHEMA, REPORT_SCHEMA, SALES_SCHEMA

BEGUN = "2024-03-01 02:00:00"


def report(spark, rows):
    return spark.createDataFrame(
        [(params, result, task, "2024-03-01 03:00:00", "", begun, sku, 0, pt) for task, sku, pt, begun, params, result in rows], REPORT_SCHEMA
    )


def run(spark, rows, table, as_of):
    products = spark.createDataFrame([(1, "A", 0), (1, "A", 0), (2, "B", 0), (3, "B", 0), (4, None, 0), (5, "", 0)], PRODUCT_SCHEMA)
    days = [(1, 5.0, "2024-03-01", 0), (1, -1.0, "2024-03-07 00:00:00", 0), (1, None, "2024-03-02", 0), (1, 50.0, "2024-03-08", 0),
            (1, 70.0, "2024-02-29", 0), (1, 90.0, "2024-03-03", 1), (2, 9.0, "2024-03-03", 0)]
    sales = spark.createDataFrame([(*day, LOADED) for day in days], SALES_SCHEMA)
    history = forecast_history_job(spark, report(spark, rows), products, sales, table, dt.date.fromisoformat(as_of))
    return sorted((r.shell_task_id, r.sku or "-", r.predict_days or 0, r.status, r.actual, r.error) for r in history.collect())


def test_status_and_actual_sales(spark, database):
    week = "预测天数：7<br/>系数：0.5"
    rows = [
        ("a", "A", 0, BEGUN, week, 6.0),
        ("a", "A", 0, BEGUN, week, 6.0),
        ("b", "A", 0, BEGUN, "步长：0.1<br/>预测天数：8", 6.0),
        ("c", "A", 0, BEGUN, "预测天数：9", 6.0),
        ("c2", "A", 0, BEGUN, "预测天数：2147483647", 6.0),
        ("d", "A", 0, "2024/03/01", week, 6.0),
        ("e", "A", 0, BEGUN, "预测天数：7 <br/>预测天数：7", 6.0),
        ("f", "A", 0, BEGUN, "预测天数：99999999999", 6.0),
        ("g", "A", 0, BEGUN, "预测天数：0", 6.0),
        ("h", "A", 1, BEGUN, week, 6.0),
        ("i", "B", 0, BEGUN, week, 6.0),
        ("j", None, 0, BEGUN, week, 6.0),
        ("k", "", 0, BEGUN, week, 6.0),
        ("l", "A", 0, "0001-01-01", "预测天数：738946", 100.0),
        ("m", "A", 0, BEGUN, None, 6.0),
    ]
    assert run(spark, rows, f"{database}.history", "2024-03-09") == [
        ("a", "A", 7, "scored", 4.0, 2.0),
        ("a", "A", 7, "scored", 4.0, 2.0),
        ("b", "A", 8, "scored", 54.0, -48.0),
        ("c", "A", 9, "open", None, None),
        ("c2", "A", 2147483647, "open", None, None),
        ("d", "A", 7, "unreadable", None, None),
        ("e", "A", 0, "unreadable", None, None),
        ("f", "A", 0, "unreadable", None, None),
        ("g", "A", 0, "unreadable", None, None),
        ("h", "A", 7, "unknown_sku", None, None),
        ("i", "B", 7, "shared_sku", None, None),
        ("j", "-", 7, "unknown_sku", None, None),
        ("k", "-", 7, "scored", 0.0, 6.0),
        ("l", "A", 738946, "scored", 75.0, 25.0),
        ("m", "A", 0, "unreadable", None, None),
    ]


def test_later_runs_keep_earlier_tasks_and_score_open_rows(spark, database):
    table = f"{database}.history"
    first = [("t1", "A", 0, BEGUN, "预测天数：7", 6.0)] * 2
    second = [("t2", "A", 0, "2024-03-08", "预测天数：7", 1.0)]
    opened = ("t1", "A", 7, "open", None, None)
    assert run(spark, first, table, "2024-03-05") == [opened] * 2
    assert run(spark, first, table, "2024-03-05") == [opened] * 2
    expected = [("t1", "A", 7, "scored", 4.0, 2.0)] * 2 + [("t2", "A", 7, "open", None, None)]
    assert run(spark, second, table, "2024-03-09") == expected
    assert run(spark, second, table, "2024-03-09") == expected
    assert run(spark, [], table, "2024-03-15") == expected[:2] + [("t2", "A", 7, "scored", 50.0, -49.0)]
