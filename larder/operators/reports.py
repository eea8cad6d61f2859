"""Delivery reports: courier ratings, customer spend, tracking, reconciliation,
promotion validity, payments, meal ratings, price drift and customer addresses.

Every report aggregates as early as it can: per-order or per-customer partial
results meet the dimension tables, never raw rows when a pre-aggregate exists.
Inputs that may hold identical copies are de-duplicated by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from larder.functions.labels import order_status_label, payment_status_label
from larder.functions.numbers import round_half_away
from larder.functions.timestamps import local_timestamp, parse_minute_timestamp
from larder.schema import ORDER_COMPLETED, PAYMENT_PAID

# Sums of decimal(18,2) money are decimal(28,2), however they are pre-aggregated.
MONEY_SUM = "decimal(28,2)"


def rated_completed_orders(orderqueue: DataFrame, feedback: DataFrame) -> DataFrame:
    """Completed queue rows with a courier, joined with their (de-duplicated) feedback."""
    done = orderqueue.where((F.col("orderstatus") == ORDER_COMPLETED) & F.col("courierid").isNotNull())
    return done.select("orderid", "courierid").join(
        feedback.select("orderid", "courierrating"), "orderid", "inner")


def courier_ratings(courier: DataFrame, orderqueue: DataFrame, feedback: DataFrame) -> DataFrame:
    """Mean courier rating over completed, rated orders; 0 and 0 orders when there are none.

    Ratings are averaged per courier before they meet the courier table, so the
    join carries one row per courier whatever the order volume.
    """
    per_courier = (rated_completed_orders(orderqueue, feedback)
                   .groupBy("courierid")
                   .agg(F.avg("courierrating").alias("_rating"), F.count("*").alias("_n")))
    joined = courier.select("id").join(per_courier, F.col("id") == F.col("courierid"), "left")
    return joined.select(
        "id",
        F.coalesce(F.col("_rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rated_orders"),
    )


def in_period(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col < end``; the range reaches the Parquet scan as a pushed filter."""
    return df.where((F.col(col) >= local_timestamp(start)) & (F.col(col) < local_timestamp(end)))


def customer_spend(order: DataFrame) -> DataFrame:
    """Order count and summed totals per customer id (orders already de-duplicated and filtered)."""
    return order.groupBy("customerid").agg(
        F.count("*").alias("orders"), F.sum("totalprice").alias("total"))


def customer_spend_by_city(order: DataFrame, customer: DataFrame, city: DataFrame) -> DataFrame:
    """Customers, orders and totals per customer city.

    Orders are first reduced to one row per customer, so a customer with a huge
    share of the orders is one row when it meets the customer table, and the
    count of distinct customers becomes a plain count.
    """
    per_customer = customer_spend(order)
    buyer = customer.select(F.col("id").alias("customerid"), "cityid")
    located = per_customer.join(buyer, "customerid", "inner")
    per_city = located.groupBy("cityid").agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"),
        F.sum("total").cast(MONEY_SUM).alias("total"))
    names = city.select(F.col("id").alias("_city"), F.col("name").alias("city_name"))
    return (per_city.join(names, per_city["cityid"] == names["_city"], "left")
            .select("cityid", "city_name", "customers", "orders", "total"))


def order_tracking(orderqueue: DataFrame, order: DataFrame, courier: DataFrame) -> DataFrame:
    """Status label, creation and estimated time, and courier name for each queued order."""
    queued = orderqueue.join(order.select(F.col("id").alias("orderid"), "createdat"), "orderid", "inner")
    names = courier.select(F.col("id").alias("_courier"),
                           F.col("firstname").alias("courier_firstname"),
                           F.col("lastname").alias("courier_lastname"))
    joined = queued.join(names, queued["courierid"] == names["_courier"], "left")
    return joined.select("orderid", "createdat", "orderstatus",
                         order_status_label("orderstatus").alias("status_label"),
                         "estimatedtime", "courierid", "courier_firstname", "courier_lastname")


def reconcile_order_totals(order: DataFrame, basket: DataFrame) -> DataFrame:
    """Stored total against ``sum(quantity * positionprice) * (1 - totaldiscount)``, exactly.

    Lines are summed per order before the join, so both sides are partitioned
    by order id and the join needs no further exchange.
    """
    lines = basket.groupBy("orderid").agg(
        F.sum(F.col("quantity") * F.col("positionprice")).cast("decimal(38,2)").alias("lines_total"))
    joined = order.select("id", "totalprice", "totaldiscount").join(
        lines, F.col("id") == F.col("orderid"), "left")
    expected = (F.col("lines_total") * (F.lit(1) - F.col("totaldiscount"))).cast("decimal(38,6)")
    diff = (F.col("totalprice") - F.col("expected_total")).cast("decimal(38,6)")
    rounded = round_half_away(F.col("expected_total"), 2)
    return (joined.select("id", "totalprice", "totaldiscount", "lines_total",
                          expected.alias("expected_total"))
            .select("id", "totalprice", "totaldiscount", "lines_total", "expected_total",
                    diff.alias("difference"),
                    (F.col("totalprice") == rounded).alias("matches")))


def bound_check(raw: Column, check: Column) -> Column:
    """Three-valued check of a text bound: true when null, unknown when it does not parse."""
    return F.when(raw.isNull(), F.lit(True)).when(parse_minute_timestamp(raw).isNotNull(), check)


def promocode_validity(applied: DataFrame, order: DataFrame, promocode: DataFrame) -> DataFrame:
    """Whether each applied promotion was active and inside its window when the order was made."""
    codes = promocode.select(
        F.col("id").alias("promocodeid"), "isactive",
        F.col("validfrom").alias("_from_raw"), F.col("validuntil").alias("_until_raw"))
    pairs = applied.select("orderid", "promocodeid").distinct()
    orders = order.select(F.col("id").alias("orderid"), "createdat")
    joined = pairs.join(orders, "orderid", "inner").join(codes, "promocodeid", "inner")
    created = F.col("createdat")
    from_ok = bound_check(F.col("_from_raw"), parse_minute_timestamp("_from_raw") <= created)
    until_ok = bound_check(F.col("_until_raw"), created < parse_minute_timestamp("_until_raw"))
    valid = F.col("isactive") & from_ok & until_ok
    return joined.select("orderid", "promocodeid", "createdat", "isactive", valid.alias("valid"))


def payment_summary(payment: DataFrame, order: DataFrame) -> DataFrame:
    """Orders and summed totals per payment status, with the status label.

    A payment row is unique per order, so counting rows counts distinct orders
    and the aggregate stays a map-side partial count.
    """
    paid = payment.select("orderid", "paymentstatus").join(
        order.select(F.col("id").alias("orderid"), "totalprice"), "orderid", "inner")
    out = paid.groupBy("paymentstatus").agg(
        F.count("*").alias("orders"), F.sum("totalprice").alias("amount"))
    return out.select("paymentstatus", payment_status_label("paymentstatus").alias("label"),
                      "orders", "amount")


def meal_ratings(meal: DataFrame, basket: DataFrame, feedback: DataFrame) -> DataFrame:
    """Mean order rating per meal, one vote per rated order containing it.

    Votes are counted per meal id before the menu is joined, so the busiest
    meal is pre-aggregated on the map side instead of landing in one task.
    """
    votes = (basket.select("orderid", "mealid").distinct()
             .join(feedback.select("orderid", "orderrating"), "orderid", "inner"))
    per_meal = votes.groupBy("mealid").agg(
        F.avg("orderrating").alias("rating"), F.count("*").alias("votes"))
    menu = meal.select(F.col("id").alias("mealid"), "name")
    return per_meal.join(menu, "mealid", "inner").select("mealid", "name", "rating", "votes")


def price_drift(basket: DataFrame, meal: DataFrame) -> DataFrame:
    """Basket lines whose order-time price differs from the current menu price."""
    menu = meal.select(F.col("id").alias("_meal"), "price").where(F.col("price").isNotNull())
    lines = basket.where(F.col("positionprice").isNotNull())
    joined = lines.join(menu, lines["mealid"] == menu["_meal"], "inner")
    return (joined.where(F.col("positionprice") != F.col("price"))
            .select("orderid", "mealid", "quantity", "positionprice", "price"))


def customer_addresses(customer: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Each customer with their city name and, if set, their default address."""
    names = city.select(F.col("id").alias("_city"), F.col("name").alias("city_name"))
    addr = address.select(F.col("id").alias("_addr"), "street", "building", "flat")
    out = (customer.join(names, customer["cityid"] == names["_city"], "left")
           .join(addr, customer["addressid"] == addr["_addr"], "left"))
    return out.select("id", "firstname", "lastname", "cityid", "city_name", "addressid",
                      "street", "building", "flat")


def completed_unpaid_orders(orderqueue: DataFrame, payment: DataFrame, order: DataFrame) -> DataFrame:
    """Completed orders whose payment is missing or not in the paid state."""
    done = orderqueue.where(F.col("orderstatus") == ORDER_COMPLETED).select("orderid")
    done = done.join(order.select(F.col("id").alias("orderid"), "totalprice"), "orderid", "inner")
    pays = payment.select("orderid", "paymentstatus")
    joined = done.join(pays, "orderid", "left")
    unpaid = F.col("paymentstatus").isNull() | (F.col("paymentstatus") != PAYMENT_PAID)
    return joined.where(unpaid).select("orderid", "paymentstatus", "totalprice")


def revenue_by_city(order: DataFrame, address: DataFrame, cities: DataFrame) -> DataFrame:
    """Orders and revenue per city for the given cities (id, name), through the order's address."""
    per_address = order.groupBy("addressid").agg(
        F.count("*").alias("_n"), F.sum("totalprice").alias("_sum"))
    located = address.select(F.col("id").alias("addressid"), "cityid").join(
        cities.select(F.col("id").alias("cityid"), "name"), "cityid", "inner")
    joined = per_address.join(located, "addressid", "inner")
    return joined.groupBy("cityid", "name").agg(
        F.sum("_n").alias("orders"), F.sum("_sum").cast(MONEY_SUM).alias("revenue"))


def promocode_usage(order: DataFrame, applied: DataFrame, promocode: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per promotion and calendar month of the order.

    ``order`` and ``applied`` must hold each order and each (order, promotion)
    pair once. Counts and sums are partial aggregates per (promotion, month);
    the distinct customer count first groups on the customer as well, so a
    promotion used by a large share of all orders still spreads over many tasks.
    The promotion names join the aggregated rows, one per promotion and month.
    """
    used = applied.select("orderid", "promocodeid").join(
        order.select(F.col("id").alias("orderid"), "createdat", "customerid", "totalprice"), "orderid", "inner")
    per_month = (used.groupBy("promocodeid", F.trunc("createdat", "month").alias("month"))
                 .agg(F.count("*").alias("orders"), F.count_distinct("customerid").alias("customers"),
                      F.sum("totalprice").cast(MONEY_SUM).alias("revenue")))
    names = promocode.select(F.col("id").alias("_pid"), "code")
    return (per_month.join(names, per_month["promocodeid"] == names["_pid"], "left")
            .select("promocodeid", "code", "month", F.col("orders").cast("bigint").alias("orders"),
                    F.col("customers").cast("bigint").alias("customers"), "revenue"))


def courier_daily_load(orderqueue: DataFrame, order: DataFrame) -> DataFrame:
    """Completed orders, distinct customers and revenue per courier and day of order creation.

    ``order`` must hold each order once. Completed queue rows with a courier
    meet the orders on the order id; counts and sums are partial aggregates per
    (courier, day).
    """
    done = orderqueue.where((F.col("orderstatus") == ORDER_COMPLETED) & F.col("courierid").isNotNull()) \
                     .select("orderid", "courierid")
    joined = done.join(order.select(F.col("id").alias("orderid"), "createdat", "customerid", "totalprice"),
                       "orderid", "inner")
    return (joined.groupBy("courierid", F.to_date("createdat").alias("day"))
            .agg(F.count("*").cast("bigint").alias("orders"),
                 F.count_distinct("customerid").cast("bigint").alias("customers"),
                 F.sum("totalprice").cast(MONEY_SUM).alias("revenue")))


def customer_repeat_rate(order: DataFrame) -> DataFrame:
    """Customers by year of their first order, and how many ordered again within a year of it.

    ``order`` must hold each order once. Each customer's first order time is
    a partial aggregate; it then meets that customer's orders in an inner
    join, where adaptive execution can split a very active customer's rows.
    Another order counts when it is created after the first one and no more
    than one year later; several orders in the first order's very instant do
    not count as a return.
    """
    orders = order.select("customerid", "createdat").where(
        F.col("customerid").isNotNull() & F.col("createdat").isNotNull())
    first = orders.groupBy("customerid").agg(F.min("createdat").alias("_first"))
    later = (orders.join(first, "customerid", "inner")
             .where((F.col("createdat") > F.col("_first"))
                    & (F.col("createdat") <= F.col("_first") + F.expr("INTERVAL 1 YEAR")))
             .select("customerid").distinct()
             .withColumn("_returned", F.lit(1)))
    cohorts = first.join(later, "customerid", "left").groupBy(F.year("_first").alias("cohort_year")).agg(
        F.count("*").cast("bigint").alias("customers"),
        F.coalesce(F.sum("_returned"), F.lit(0)).cast("bigint").alias("returned"))
    return cohorts.select("cohort_year", "customers", "returned",
                          (F.col("returned") / F.col("customers")).alias("repeat_rate")) \
                  .orderBy("cohort_year")


def meal_revenue_by_month(basket: DataFrame, order: DataFrame, meal: DataFrame) -> DataFrame:
    """Basket lines, quantity and line revenue per menu item and calendar month of the order.

    Every basket line counts; ``order`` must hold each order once. Lines are
    summed per (order, meal) before they meet the orders, the month totals are
    partial aggregates per (meal, month), and the meal names join the result,
    one row per meal and month.
    """
    lines = (basket.groupBy("orderid", "mealid")
             .agg(F.count("*").alias("_lines"), F.sum("quantity").alias("_quantity"),
                  F.sum(F.col("quantity") * F.col("positionprice")).alias("_revenue")))
    dated = lines.join(order.select(F.col("id").alias("orderid"), "createdat"), "orderid", "inner")
    per_month = (dated.groupBy("mealid", F.trunc("createdat", "month").alias("month"))
                 .agg(F.sum("_lines").cast("bigint").alias("lines"),
                      F.sum("_quantity").cast("bigint").alias("quantity"),
                      F.sum("_revenue").cast(MONEY_SUM).alias("revenue")))
    names = meal.select(F.col("id").alias("_mid"), "name")
    return (per_month.join(names, per_month["mealid"] == names["_mid"], "left")
            .select("mealid", "name", "month", "lines", "quantity", "revenue"))


def courier_rating_trend(orderqueue: DataFrame, feedback: DataFrame, order: DataFrame) -> DataFrame:
    """Each courier's rated completed orders and mean rating per calendar month of order creation.

    ``feedback`` and ``order`` must hold each order once. Ratings are averaged
    per (courier, month) as partial aggregates.
    """
    rated = rated_completed_orders(orderqueue, feedback)
    dated = rated.join(order.select(F.col("id").alias("orderid"), "createdat"), "orderid", "inner")
    return (dated.groupBy("courierid", F.trunc("createdat", "month").alias("month"))
            .agg(F.count("*").cast("bigint").alias("rated_orders"), F.avg("courierrating").alias("rating")))


def promocode_discount_given(entries: DataFrame, order: DataFrame, promocode: DataFrame) -> DataFrame:
    """Orders and money per promotion and month; discounts taken back count against it."""
    months = order.select(F.col("id").alias("orderid"), F.trunc("createdat", "month").alias("month"))
    given = (entries.select("orderid", "promocodeid", "amount").join(months, "orderid")
             .groupBy("promocodeid", "month", "orderid").agg(F.sum("amount").alias("amount"))
             .groupBy("promocodeid", "month").agg(F.count("orderid").alias("orders"),
                                                  F.sum("amount").cast(MONEY_SUM).alias("discount")))
    codes = promocode.select(F.col("id").alias("_promotion"), "code")
    return given.join(codes, given["promocodeid"] == codes["_promotion"], "left").select(
        "promocodeid", "month", "code", "orders", "discount")


def order_funnel(order: DataFrame, status_log: DataFrame) -> DataFrame:
    """Orders per month by the statuses that they reached, the cancelled ones by the last step before."""
    steps = {"preparing": 1, "delivering": 2, "completed": 3, "cancelled": 4}
    reached = status_log.groupBy("orderid").agg(
        *[F.coalesce(F.bool_or(F.col("status") == n), F.lit(False)).alias(s) for s, n in steps.items()])
    lost = {"lost_waiting": ~F.col("preparing") & ~F.col("delivering"),
            "lost_preparing": F.col("preparing") & ~F.col("delivering"), "lost_delivering": F.col("delivering")}
    joined = order.join(reached, order["id"] == reached["orderid"], "left")
    return joined.groupBy(F.trunc("createdat", "month").alias("month")).agg(
        F.count("*").alias("orders"), *[F.count_if(F.col(s)).alias(s) for s in steps],
        *[F.count_if(F.col("cancelled") & at).alias(s) for s, at in lost.items()])
