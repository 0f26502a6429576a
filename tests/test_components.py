from restock.operators.components import connected_components
from restock.operators.anomalies import sales_line_anomalies
from restock.operators.identity import connected_numbers


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (5, 5), (None, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_numbers_linked_by_keys(spark):
    links = [("n1", "x"), ("n2", "x"), ("n2", "y"), ("n3", "y"), ("n4", "z")]
    found = connected_numbers(spark.createDataFrame(links, "number string, key string")).collect()
    assert sorted(map(tuple, found)) == [("n1", "n1"), ("n2", "n1"), ("n3", "n1"), ("n4", "n4")]


def test_lone_wild_price_is_flagged(spark):
    rows = [("s", str(i), "c", "a", 1.0, 10.0 if i else 9999.0) for i in range(20)]
    sales = (spark.createDataFrame(rows, "source string, invoice_no string, customer string, item string, quantity double, unit_price double")
             .selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' as invoice_date", "timestamp_ntz'2024-01-02 00:00:00' as posted_at"))
    assert [r.invoice_no for r in sales_line_anomalies(sales).where("is_outlier").collect()] == ["0"]
