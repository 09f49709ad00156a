import datetime as dt
import random

from pyspark.sql import functions as F

from partner_ledger.operators.nesting import ordered_arrays


def test_ordered_arrays_match_python_sort_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = 1 if i % 3 == 0 else rng.randint(2, 40)   # group 1 holds a third of the rows
        day = None if i % 97 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 900))
        rows.append((group, day, rng.randint(1, 10 ** 6) * 10 + i % 10))
    df = spark.createDataFrame(rows, "g long, d date, id long")
    for descending in (False, True):
        got = {r.g: r.ids for r in ordered_arrays(df, "g", "d", "id", F.col("id"), "ids", descending).collect()}
        for g in {r[0] for r in rows}:
            mine = [(d, i) for gg, d, i in rows if gg == g]
            known = sorted((x for x in mine if x[0] is not None),
                           key=lambda x: ((-x[0].toordinal()) if descending else x[0].toordinal(), x[1]))
            want = [i for _, i in known] + sorted(i for d, i in mine if d is None)
            assert got[g] == want
    by_id = {r.g: r.ids for r in ordered_arrays(df, "g", "id", "id", F.col("id"), "ids").collect()}
    assert by_id[1] == sorted(i for g, _, i in rows if g == 1)
