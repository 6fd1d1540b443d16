"""Per-patron figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import fold
from stagedoor.functions.time import age_years
from stagedoor.operators.tickets import distinct_tickets
from stagedoor.sources.tables import Tables


def patron_order_summary(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Orders and tickets per patron and fee tier, with the patron's age on ``as_of``: the grain of the age rules."""
    tiers = F.broadcast(t.code_value.select(F.col("code_id").alias("fee_id"), fold("code_name").alias("fee_tier")))
    tickets = distinct_tickets(t.ticket.select("ticket_id", "order_id").where(F.col("order_id").isNotNull())).groupBy(
        "order_id").agg(F.count(F.lit(1)).alias("_tickets"))
    orders = t.ticket_order.where(F.col("cust_id").isNotNull()).join(tiers, "fee_id", "left").join(tickets, "order_id", "left")
    per_tier = orders.groupBy("cust_id", "fee_tier").agg(
        F.count(F.lit(1)).alias("num_orders"), F.coalesce(F.sum("_tickets"), F.lit(0)).alias("num_tickets"))
    return t.patron.select("cust_id", age_years("cust_dob", as_of).alias("age_years")).join(per_tier, "cust_id").select(
        "cust_id", "fee_tier", "age_years", "num_orders", "num_tickets")


PATRON_ORDER_SUMMARY_SQL = """
SELECT p.cust_id, lower(rtrim(f.code_name)) AS fee_tier,
       any_value(CAST(year(DATE '{as_of}') - year(cust_dob) - CASE
         WHEN cust_dob + to_years(CAST(year(DATE '{as_of}') - year(cust_dob) AS INTEGER)) > DATE '{as_of}'
         THEN 1 ELSE 0 END AS INTEGER)) AS age_years,
       count(DISTINCT o.order_id) AS num_orders, count(DISTINCT t.ticket_id) AS num_tickets
FROM patron p JOIN ticket_order o ON o.cust_id = p.cust_id
LEFT JOIN code_value f ON f.code_id = o.fee_id LEFT JOIN ticket t ON t.order_id = o.order_id
GROUP BY p.cust_id, lower(rtrim(f.code_name))"""
