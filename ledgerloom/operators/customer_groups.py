"""Customers who belong together through shared contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components


def _shared(column: str) -> Column:
    """A value as it is compared: lower-cased, without spaces at its ends."""
    return F.nullif(F.trim(F.lower(column)), F.lit(""))


def connected_customers(customers: DataFrame, accounts: DataFrame, folder: str) -> DataFrame:
    """``group_id``, ``group_size`` and ``group_balance`` of every customer.

    Customers are linked by an equal email, phone number, address or full
    name, and links chain. Missing and empty values link nobody. The group's
    id is its smallest customer id, and its balance the sum over all accounts
    of its customers. Links are kept in tables under ``folder``.
    """
    first, last = _shared("first_name"), _shared("last_name")
    details = {c: F.struct(_shared(c).alias("a"), F.lit("").alias("b")) for c in ("email", "phone_number", "address")}
    details["name"] = F.struct(first.alias("a"), last.alias("b"))
    entries = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in details.items()))
    held = customers.select("customer_id", F.explode(entries).alias("entry")).select("customer_id", "entry.*")
    held = held.where("value.a is not null and value.b is not null")
    # everybody with a value is linked to the smallest id that has it
    centres = held.groupBy("kind", "value").agg(F.min("customer_id").alias("centre"), F.count(F.lit(1)).alias("n"))
    links = held.join(centres.where("n > 1"), ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("centre").alias("b"))
    groups = connected_components(links, folder).withColumnsRenamed({"node": "customer_id", "component": "group_id"})
    owned = accounts.groupBy("customer_id").agg(F.sum("balance").alias("balance"))
    members = (
        customers.select("customer_id")
        .join(groups, "customer_id", "left")
        .join(owned, "customer_id", "left")
        .select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id"), "balance")
        .checkpoint()
    )
    balance = F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(25,2)")
    totals = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), balance.alias("group_balance"))
    return members.join(totals, "group_id").select("customer_id", "group_id", "group_size", "group_balance")
