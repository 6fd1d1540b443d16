"""The age rules over time: how orders fared on their own day, and what changed between two reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.codes import MIN_AGE, PREMIUM_FEES, PREMIUM_MIN_AGE, codes_named
from stagedoor.functions.time import today_utc, under_age, utc_date
from stagedoor.sources.tables import Tables


def _orders_with_age(t: Tables, patrons: DataFrame) -> DataFrame:
    """Orders with ``cust_dob`` of their patron, if among ``patrons``, and whether they are VIP or VVIP."""
    fees = codes_named(t.code_value, PREMIUM_FEES).select(F.col("code_id").alias("fee_id"), F.lit(True).alias("_premium"))
    return t.ticket_order.join(fees, "fee_id", "left").join(patrons.select("cust_id", "cust_dob"), "cust_id", "left").select(
        "order_id", "ordered_at", "cust_dob", F.coalesce("_premium", F.lit(False)).alias("premium"))


def order_age_compliance_by_month(t: Tables) -> DataFrame:
    """Per month, all orders and those whose patron was too young on the day of the order."""
    day = utc_date("ordered_at")
    judged = _orders_with_age(t, t.patron.where(F.col("cust_dob").isNotNull())).select(
        F.trunc(day, "month").alias("order_month"), under_age("cust_dob", MIN_AGE, day).alias("_minor"),
        (F.col("premium") & under_age("cust_dob", PREMIUM_MIN_AGE, day)).alias("_vip"))
    return judged.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("num_orders"), F.count_if("_minor").alias("num_under_18"),
        F.count_if("_vip").alias("num_vip_under_21"))


def year_before(day: dt.date) -> dt.date:
    """The same day a year earlier; 28 February for a leap day."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def age_violation_changes(t: Tables, as_of: dt.date | None = None, since: dt.date | None = None) -> DataFrame:
    """Violations of the age rules found on exactly one of two dates, by default today (UTC) and a year before.

    On each date a rule judges ages at that date and sees the orders and tickets
    there were by then. Both dates are judged in one pass over orders and tickets.
    """
    as_of = as_of or today_utc()
    since = since or year_before(as_of)
    if since >= as_of:
        raise ValueError("since must be earlier than as_of")
    days = {"now": as_of, "then": since}

    def broken(years: int, seen_at: Column) -> list[Column]:
        """Whether the rule is broken on each date."""
        return [F.coalesce(under_age("cust_dob", years, day) & (utc_date(seen_at) <= F.lit(day)), F.lit(False)).alias(name)
                for name, day in days.items()]

    # Whoever is old enough on the earlier date is so on both.
    young = t.patron.where(under_age("cust_dob", PREMIUM_MIN_AGE, since))
    orders = _orders_with_age(t, young).where(F.col("cust_dob").isNotNull())
    ordered = F.col("ordered_at")
    by_order = [
        orders.where(where).select(F.lit(rule).alias("rule"), F.col("order_id").alias("host_id"), *broken(years, ordered))
        for rule, years, where in (("vip_min_age", PREMIUM_MIN_AGE, "premium"), ("customer_min_age", MIN_AGE, "true"))]
    # Copies of a ticket are equal, so the first issue of an order and event seller needs no cleaning.
    sold = t.ticket.dropna(subset=["order_id", "event_seller_id"]).groupBy("order_id", "event_seller_id").agg(
        F.min("issued_at").alias("issued_at"))
    to_minors = sold.join(orders.where(under_age("cust_dob", MIN_AGE, since)), "order_id").select(
        "event_seller_id", *broken(MIN_AGE, F.greatest("issued_at", "ordered_at")))
    either = [F.bool_or(name).alias(name) for name in days]
    by_seller = (
        to_minors.groupBy("event_seller_id").agg(*either)
        .join(t.event_seller.select("event_seller_id", "ticket_seller_id"), "event_seller_id")
        .groupBy("ticket_seller_id").agg(*either)
        .join(t.ticket_seller, "ticket_seller_id", "left_semi")
        .select(F.lit("seller_sold_to_minor").alias("rule"), F.col("ticket_seller_id").alias("host_id"), *days)
    )
    return by_order[0].unionByName(by_order[1]).unionByName(by_seller).where("now <> then").select(
        "rule", "host_id", F.when(F.col("now"), F.lit("opened")).otherwise(F.lit("closed")).alias("change"),
        F.lit(since).alias("since"), F.lit(as_of).alias("as_of"))


# Reference SQL: each rule on each date, compared.
_DAY = "CAST(ordered_at AT TIME ZONE 'UTC' AS DATE)"
ORDER_AGE_COMPLIANCE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS order_month, count(*) AS num_orders,
       count(*) FILTER (p.cust_dob + INTERVAL 18 YEAR > {_DAY}) AS num_under_18,
       count(*) FILTER (p.cust_dob + INTERVAL 21 YEAR > {_DAY} AND o.fee_id IN (
         SELECT code_id FROM code_value WHERE lower(rtrim(code_name)) IN ('vip', 'vvip'))) AS num_vip_under_21
FROM ticket_order o LEFT JOIN patron p ON p.cust_id = o.cust_id
GROUP BY 1"""

AGE_VIOLATION_CHANGES_SQL = f"""
WITH today AS (SELECT CAST(now() AT TIME ZONE 'UTC' AS DATE) AS as_of),
days AS (SELECT as_of, CAST(as_of - INTERVAL 1 YEAR AS DATE) AS since FROM today),
day AS (SELECT as_of AS d FROM days UNION ALL SELECT since FROM days),
young AS (
  SELECT d, o.order_id, o.fee_id, p.cust_dob FROM ticket_order o JOIN patron p ON p.cust_id = o.cust_id, day
  WHERE {_DAY} <= d AND p.cust_dob + INTERVAL 21 YEAR > d),
found AS (
  SELECT d, 'vip_min_age' AS rule, order_id AS host_id FROM young
  WHERE fee_id IN (SELECT code_id FROM code_value WHERE lower(rtrim(code_name)) IN ('vip', 'vvip'))
  UNION ALL SELECT d, 'customer_min_age', order_id FROM young WHERE cust_dob + INTERVAL 18 YEAR > d
  UNION ALL SELECT DISTINCT d, 'seller_sold_to_minor', s.ticket_seller_id
  FROM young JOIN ticket t USING (order_id) JOIN event_seller es ON es.event_seller_id = t.event_seller_id
  JOIN ticket_seller s ON s.ticket_seller_id = es.ticket_seller_id
  WHERE cust_dob + INTERVAL 18 YEAR > d AND CAST(t.issued_at AT TIME ZONE 'UTC' AS DATE) <= d)
SELECT rule, host_id, CASE WHEN max(d) = any_value(as_of) THEN 'opened' ELSE 'closed' END AS change,
       any_value(since) AS since, any_value(as_of) AS as_of
FROM found, days GROUP BY rule, host_id HAVING count(*) = 1"""
