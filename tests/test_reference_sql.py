"""Each report with reference SQL returns the same rows as the SQL, on clean and odd data."""

import pytest

from restock import reports
from restock.sqlref import available, reference_sql
from tests.helpers import assert_same_rows, data_dir, duck, spark_rows

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    got = spark_rows(getattr(reports, name)(spark, d))
    want = duck(d).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want, f"{name}@{folder}")
