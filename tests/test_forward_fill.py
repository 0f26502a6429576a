"""The segmented forward fill equals a sequential fill for any bucket size."""

import random

import pytest

from restock.operators.quotes import forward_fill


@pytest.mark.parametrize("bucket", [1, 7, 50, 100_000])
def test_forward_fill_matches_sequential(spark, bucket):
    rnd = random.Random(3)
    rows = [(g, i, rnd.choice([None, None, None, f"{g}{i}"]) if i > 5 else None)
            for g in ["a", "b", None] for i in range(1, 300)]
    df = spark.createDataFrame(rows, "g string, r long, v string")
    got = {(x.g, x.r): x.f for x in forward_fill(df, "g", "r", "v", "f", bucket).collect()}
    want, last = {}, {}
    for g, r, v in sorted(rows, key=lambda t: (str(t[0]), t[1])):
        if v is not None:
            last[g] = v
        want[(g, r)] = last.get(g)
    assert got == want


def test_quote_rows_same_for_both_fill_plans(spark):
    from restock.operators.quotes import quote_lines
    from restock.sources.tables import read_table
    from tests.helpers import canon, data_dir

    grid = read_table(spark, data_dir("odd"), "quote_grid")
    simple = canon([tuple(r) for r in quote_lines(grid).collect()])
    segmented = canon([tuple(r) for r in quote_lines(grid, bucket_rows=5).collect()])
    assert simple == segmented
