from fixtures import LOADED

from shelfcast.plans.cleaning import sales_cleaning_job
from shelfcast.sources.tables import SALES_SCHEMA


def test_cleaning_job(spark, database):
    # Made up for the test: one load stored twice in three forms, and rows that can't be read.
    raw = [
        (1, 2.0, "2024-03-01 00:00:00", 0), (1, 2.0, "2024-03-01", 0), (1, 2.0, "2024/03/01", 0),
        (1, 3.0, "2024-03-01", 0), (2, None, "2024-03-02 10:11:12", None), (2, None, "2024-03-02", None),
        (None, -1.0, "2024-02-29", 1), (3, 1.0, "2024/02/30", 0), (3, 1.0, "2024/02/30", 0), (3, 1.0, None, 0),
        (3, float("nan"), "2024-03-01", 0), (3, float("-inf"), "2024-03-01", 0), (3, float("nan"), "1.3.24", 0),
        (3, 1.0, "2024/03/01\n", 0), (3, 1.0, "2024/03/01 00:00:00", 0),
    ]
    sales, clean, rejects = (f"{database}.{name}" for name in ["sales", "clean", "rejects"])
    spark.createDataFrame([(*r, LOADED) for r in raw], SALES_SCHEMA).write.saveAsTable(sales)

    def rows(df):
        return sorted((tuple(r)[:4] for r in df.collect()), key=str)

    expected = sorted([
        (1, 2.0, "2024-03-01 00:00:00", 0), (1, 3.0, "2024-03-01 00:00:00", 0),
        (2, None, "2024-03-02 00:00:00", None), (None, -1.0, "2024-02-29 00:00:00", 1),
    ], key=str)
    for _ in range(2):
        assert rows(sales_cleaning_job(spark, sales, clean, rejects)) == expected
        reasons = spark.table(rejects).groupBy("reason").count().collect()
        assert {tuple(r) for r in reasons} == {("bad_date", 6), ("bad_count", 2)}
    assert spark.table(sales).count() == len(raw)
    again = sales_cleaning_job(spark, clean, f"{database}.clean_again", f"{database}.rejects_again")
    assert rows(again) == expected and spark.table(f"{database}.rejects_again").count() == 0
