"""What customers hold, how they were won, how they are served, and what the portfolio is worth."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.business import safe_rate

#: Activity types of each stage of a sale, from the first contact to the signature.
FUNNEL = (("Initial Contact",), ("Product Presentation",), ("Follow-up Call", "Client Meeting"), ("Contract Signing",))


def cross_sell_recommendation(policies: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """For each customer, the ``top_n`` products most often held together with one that they have.

    The score of a product is the largest share, over the products that the customer holds, of those
    holders who have it as well. Customers with the same products get the same advice, so it is worked
    out once for each combination, and an account with very many policies counts as one combination.
    """
    known = policies.join(products.select("product_id").distinct(), "product_id", "left_semi")
    customers = known.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("held"))
    combinations = customers.groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    single = combinations.select("held", "n", F.explode("held").alias("a"))
    together = single.select("a", "n", F.explode("held").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("both"))
    holders = together.where("a = b").select("a", F.col("both").alias("holders"))
    share = F.col("both").cast("double") / F.col("holders")
    shares = together.where("a <> b").join(holders, "a").select("a", "b", share.alias("score"))
    others = single.drop("n").join(shares, "a").where(~F.array_contains("held", F.col("b")))
    best = others.groupBy("held", F.col("b").alias("product_id")).agg(F.max("score").alias("score"))
    order = Window.partitionBy("held").orderBy(F.desc("score"), "product_id")
    best = best.withColumn("recommendation_rank", F.row_number().over(order)).where(F.col("recommendation_rank") <= top_n)
    return customers.join(best, "held").select("customer_id", "recommendation_rank", "product_id", "score")


def sales_funnel_conversion(activities: DataFrame) -> DataFrame:
    """Per marketing programme and stage: customers who got there, their share, and the days it took.

    A customer gets to a stage on the first day of such an activity that is not before the day of the stage
    before. They belong to the programme of their first contact. Only the distinct days of each stage are
    gathered for a customer, however many activities there are.
    """
    done = activities.where("status = 'Completed'")
    day = F.col("activity_date")
    days = [F.collect_set(F.when(F.col("activity_type").isin(*kinds), day)).alias(f"days{n}") for n, kinds in enumerate(FUNNEL, 1)]
    first = F.when(F.col("activity_type").isin(*FUNNEL[0]), F.struct("activity_date", "activity_id"))
    rows = done.groupBy("customer_id").agg(*days, F.min_by("program_id", first).alias("program_id"))
    rows = rows.withColumn("day1", F.array_min("days1")).where("day1 is not null")
    for n in range(2, len(FUNNEL) + 1):
        before = F.col(f"day{n - 1}")
        rows = rows.withColumn(f"day{n}", F.array_min(F.filter(f"days{n}", lambda d: d >= before)))
    reached = []
    for n in range(1, len(FUNNEL) + 1):
        reached += [F.count(f"day{n}").alias(f"customers{n}"), F.avg(F.datediff(f"day{n}", "day1")).alias(f"days{n}")]
    stages = ", ".join(f"{n}, customers{n}, days{n}" for n in range(1, len(FUNNEL) + 1))
    per_program = rows.groupBy("program_id").agg(*reached)
    stacked = per_program.select("program_id", "customers1", F.expr(f"stack({len(FUNNEL)}, {stages}) as (stage, customers, avg_days)"))
    return stacked.select("program_id", "stage", "customers", safe_rate("customers", "customers1").alias("conversion_rate"), "avg_days")


def service_contact_cases(interactions: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each customer's service contacts in cases: a contact more than ``gap_days`` after the last opens a new one.

    Contacts within one stretch of ``gap_days`` calendar days are always of one case, so they are summed up
    first. What is put in order for a customer is at most one row for each such stretch, even for an
    account with a great many contacts.
    """
    columns = ("service_id", "customer_id", "interaction_date", "channel", "status")
    once = interactions.select(*columns).dropDuplicates(["service_id"])
    stretch = F.floor(F.datediff(F.to_date("interaction_date"), F.lit(date(1970, 1, 1))) / gap_days)
    last = F.struct("interaction_date", "service_id")
    parts = once.groupBy("customer_id", stretch.alias("stretch")).agg(
        F.min("interaction_date").alias("first"),
        F.max("interaction_date").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("channel").alias("channels"),
        F.max(F.col("status") == "Escalated").alias("escalated"),
        F.max_by("status", last).alias("status"),
    )
    order = Window.partitionBy("customer_id").orderBy("stretch")
    longest = F.make_dt_interval(F.lit(gap_days))
    opens = F.coalesce(F.col("first") > F.lag("last").over(order) + longest, F.lit(True))
    parts = parts.withColumn("opens", opens).withColumn("case", F.count_if("opens").over(order))
    contacts, status = F.sum("n"), F.max_by("status", "stretch")
    return parts.groupBy("customer_id", "case").agg(
        F.min("first").alias("case_start"),
        F.max("last").alias("case_end"),
        contacts.alias("contacts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("channels")))).cast("long").alias("channels"),
        F.max("escalated").alias("escalated"),
        status.alias("final_status"),
        ((contacts == 1) & (status == "Closed")).alias("resolved_first_contact"),
    ).drop("case")


def investment_portfolio_monthly(investments: DataFrame, returns: DataFrame, as_of: date) -> DataFrame:
    """Number, invested amount and market value of the investments held at each month-end, by fund type.

    An investment is worth its units at the last reported price. It enters the sums where its value changes,
    not in every month that it is held, and running totals over the months do the rest.
    """
    last_end = (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    held = investments.dropDuplicates(["investment_id"]).withColumn("since", F.last_day("investment_date"))
    known = held.select("investment_id", "since").join(returns.select("investment_id", "return_date", "return_id", "current_nav"), "investment_id")
    # A price reported before the first month-end counts from there on.
    reported = known.select(
        "investment_id", F.greatest("since", F.last_day("return_date")).alias("month_end"), "return_date", "return_id", F.col("current_nav").alias("price")
    )
    bought = held.select("investment_id", F.col("since").alias("month_end"), F.col("initial_nav").alias("price"))
    prices = reported.unionByName(bought, allowMissingColumns=True).groupBy("investment_id", "month_end").agg(
        F.max_by("price", F.struct("return_date", "return_id")).alias("price")
    )
    before = F.lag("price").over(Window.partitionBy("investment_id").orderBy("month_end"))
    steps = prices.withColumn("new", before.isNull()).withColumn("change", F.col("price") - F.coalesce(before, F.lit(0)))
    steps = steps.where(F.col("month_end") <= F.lit(last_end)).join(held.select("investment_id", "investment_type", "units_purchased", "amount"), "investment_id")
    changes = steps.groupBy("investment_type", "month_end").agg(
        F.count_if("new").alias("n"),
        F.sum(F.when(F.col("new"), F.col("amount"))).alias("amount"),
        F.sum(F.col("units_purchased") * F.col("change")).alias("value"),
    )
    every = changes.groupBy("investment_type").agg(F.min("month_end").alias("month_end"))
    months = F.explode(F.sequence(F.trunc("month_end", "month"), F.lit(last_end), F.expr("interval 1 month")))
    every = every.select("investment_type", months.alias("month")).select("investment_type", F.last_day("month").alias("month_end"))
    so_far = Window.partitionBy("investment_type").orderBy("month_end")
    out = every.join(changes, ["investment_type", "month_end"], "left").select(
        "month_end",
        "investment_type",
        F.sum("n").over(so_far).alias("investments"),
        F.sum("amount").over(so_far).cast("decimal(25,2)").alias("invested_amount"),
        F.round(F.sum("value").over(so_far), 2).cast("decimal(25,2)").alias("market_value"),
    )
    total = F.sum("market_value").over(Window.partitionBy("month_end")).cast("double")
    return out.withColumn("share", F.try_divide(F.col("market_value").cast("double"), total))
