"""Customer and portfolio reports on rows made up for the test, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from lumbung.plans import insights
from lumbung.schemas import SOURCE_SCHEMAS


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_products_held_together(spark):
    held = [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 10), (4, 10), (5, 13), (5, 99), (6, None)]
    policies = spark.createDataFrame(held, "customer_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in (10, 11, 12, 13, 14)], "product_id long")
    found = rows(insights.cross_sell_recommendation(policies, products, top_n=1))
    # Of four holders of 10, two have 11; all holders of 12 have 10, and half of those of 10 have 11.
    assert found == [(1, 1, 12, 0.25), (2, 1, 12, 0.25), (3, 1, 11, 0.5), (4, 1, 11, 0.5)]


def test_no_stage_of_a_sale_is_skipped(spark):
    def act(i, customer, kind, day, program=7, status="Completed"):
        return (i, 1, customer, 1, program, date(2025, 1, day), kind, "c", 1, status, "n", False, None)

    data = [
        act("a", 1, "Initial Contact", 5), act("b", 1, "Product Presentation", 3), act("c", 1, "Product Presentation", 5),
        act("d", 1, "Client Meeting", 9), act("e", 1, "Contract Signing", 8), act("f", 2, "Initial Contact", 1),
        act("g", 2, "Contract Signing", 2), act("h", 3, "Initial Contact", 2, status="Cancelled"),
        act("j", 4, "Initial Contact", 2, None), act("i", 4, "Initial Contact", 2, 8), act("i", 4, "Initial Contact", 2, 8),
    ]
    found = rows(insights.sales_funnel_conversion(spark.createDataFrame(data, SOURCE_SCHEMAS["sales_activity"])))
    assert found == [
        (7, 1, 2, 100.0, 0.0), (7, 2, 1, 50.0, 0.0), (7, 3, 1, 50.0, 4.0), (7, 4, 0, 0.0, None),
        (8, 1, 1, 100.0, 0.0), (8, 2, 0, 0.0, None), (8, 3, 0, 0.0, None), (8, 4, 0, 0.0, None),
    ]


def test_case_ends_after_a_week_of_silence(spark):
    start = datetime(2025, 1, 1, 12)
    hours = [0, 168, 168 * 2, 168 * 3 + 1, 168 * 5]
    data = [(f"s{i}", 1, 1, None, start + timedelta(hours=h), "t", f"c{i % 2}", None, "d", 1, "Closed" if i else "Escalated", None, None, None) for i, h in enumerate(hours)]
    found = rows(insights.service_contact_cases(spark.createDataFrame([*data, data[0]], SOURCE_SCHEMAS["service_interaction"])))
    at = [start + timedelta(hours=h) for h in hours]
    assert found == [(1, at[0], at[2], 3, 2, True, "Closed", False), (1, at[3], at[3], 1, 1, False, "Closed", True), (1, at[4], at[4], 1, 1, False, "Closed", True)]


def test_portfolio_is_valued_at_the_last_price(spark):
    bought = [("I1", "P", "A", "r", date(2025, 1, 10), D(100), "m", D(10), D(10)), ("I2", "P", "B", "r", date(2025, 2, 28), D(50), "m", D(5), D(10))]
    prices = [("r1", "I1", date(2025, 1, 31), D(11)), ("r2", "I1", date(2025, 3, 2), D(12)), ("r3", "I1", date(2025, 3, 2), D(13)), ("r4", "I9", date(2025, 1, 1), D(1)), ("r5", "I2", date(2025, 1, 1), D(6))]
    returns = [(r, i, d, 1.0, nav, D(0), D(0), D(0)) for r, i, d, nav in prices]
    found = insights.investment_portfolio_monthly(
        spark.createDataFrame([*bought, bought[0]], SOURCE_SCHEMAS["investment"]), spark.createDataFrame(returns, SOURCE_SCHEMAS["investment_return"]), date(2025, 3, 31)
    )
    assert [(r[0].month, r[1], r[2], int(r[3]), int(r[4])) for r in found.orderBy("month_end", "investment_type").collect()] == [
        (1, "A", 1, 100, 110), (2, "A", 1, 100, 110), (2, "B", 1, 50, 60), (3, "A", 1, 100, 130), (3, "B", 1, 50, 60),
    ]
    assert abs(found.where("month_end = '2025-03-31' and investment_type = 'A'").first().share - 130 / 190) < 1e-12
