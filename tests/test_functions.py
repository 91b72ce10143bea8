import datetime as dt
import math

from pyspark.sql import functions as F

from shelfcast.functions import array_text, double_text, parse_sale_day, round2_exact


def test_sale_day_accepts_only_two_layouts(spark):
    texts = [
        ("2024-03-22 00:00:00", dt.date(2024, 3, 22)),
        ("2024-03-22", dt.date(2024, 3, 22)),
        ("2024-03-22 13:05:09", dt.date(2024, 3, 22)),
        ("2024/03/22", None),
        ("2024-02-30", None),
        ("2024-03-22 25:00:00", None),
        (" 2024-03-22", None),
        ("2024-03-22 ", None),
        ("2024-3-22", None),
        ("12024-03-22", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_day(F.col("t"))).collect()]
    assert got == [d for _, d in texts]


def test_round_uses_the_exact_binary_value(spark):
    cases = [(2.675, 2.67), (1.005, 1.0), (0.125, 0.13), (-0.125, -0.13), (-0.001, 0.0), (42.7770914775, 42.78),
             (-0.0018536730, 0.0), (1e7 + 0.005, 10000000.01), (3.0, 3.0)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round2_exact(F.col("x"))).collect()]
    assert got == [y for _, y in cases]
    assert all(math.copysign(1.0, g) == 1.0 for g in got if g == 0.0)


def test_double_text_matches_java_formatting(spark):
    cases = [(0.1, "0.1"), (105.0, "105.0"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (0.001, "0.001"),
             (0.00099, "9.9E-4"), (5.311561712171934e18, "5.311561712171934E18"), (-1e23, "-1.0E23"), (None, None), (1515.1067759209, "1515.1067759209")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    assert [r[0] for r in df.select(double_text(F.col("x"))).collect()] == [t for _, t in cases]
    arr = spark.createDataFrame([([1.0, -2.5, 1e7],)], "w array<double>")
    assert arr.select(array_text(F.col("w"))).first()[0] == "[1.0,-2.5,1.0E7]"


def test_a_final_newline_is_not_part_of_a_day_or_an_id(spark):
    from shelfcast.functions.dates import parse_sale_day
    from shelfcast.plans.materials import as_bigint

    row = spark.createDataFrame([("2024-03-22\n", "12\n")], "day string, id string").select(
        parse_sale_day(F.col("day")), as_bigint(F.col("id"))
    ).first()
    assert tuple(row) == (None, None)
