"""Token joins on skewed keys, join counts and EAV pivots, against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import product

from pyspark.sql import functions as F
from velado.operators.joins import join_row_count, keyed_join


def _sides(spark):
    # One hot key holds most left rows; NULL keys and unmatched keys are included.
    left = [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None)]
    right = [(j, k) for j, k in enumerate(["hot", "hot", "k0", "k3", "k9", None])]
    return (
        spark.createDataFrame(left, "lid bigint, k string"),
        spark.createDataFrame(right, "rid bigint, k string"),
        left,
        right,
    )


def test_keyed_join_gives_all_pairs(spark):
    l, r, left, right = _sides(spark)
    joined = keyed_join(l, r, F.upper(F.col("k")), F.upper(F.col("k")), token_name="tok")
    got = Counter((row["lid"], row["rid"]) for row in joined.select("lid", "rid").collect())
    want = Counter((a, b) for (a, ka), (b, kb) in product(left, right) if ka is not None and ka == kb)
    assert got == want


def test_keyed_left_join_keeps_rows_without_a_token(spark):
    l, r, left, right = _sides(spark)
    joined = keyed_join(l, r.drop("k"), F.upper(F.col("k")), F.lit(None).cast("string"), how="left")
    assert Counter(row["lid"] for row in joined.collect()) == Counter(a for a, _ in left)
    assert "__spread" not in joined.columns


def test_join_row_count_equals_brute_force(spark):
    l, r, left, right = _sides(spark)
    rows = join_row_count(l.select("k"), r.select("k"), "k").first()["rows"]
    assert rows == sum(1 for (_, ka), (_, kb) in product(left, right) if ka is not None and ka == kb)
