"""People enrolled in the loyalty programme under several customer IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanledger.operators.components import connected_components

PHONE_DIGITS = 9


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers who share an email or phone with another, directly or through
    others: (customer_id, persona_id, n_clientes).

    `customers` has one row per customer_id. Only emails with an `@` count, and
    of a phone its last nine digits, so country codes and separators don't
    matter. Each contact ties its customers to the smallest of them, so a phone
    that a third of all customers gave costs one edge per customer.
    """
    digits = F.regexp_replace("telefono", "[^0-9]", "")
    email = F.when(F.contains("email", F.lit("@")), F.col("email"))
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    # An email has an @ and a phone has none, so the two don't meet.
    contacts = customers.where("customer_id IS NOT NULL").select(
        "customer_id", F.explode(F.array(email, phone)).alias("contact")
    )
    contacts = contacts.where("contact IS NOT NULL")
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count("*").alias("n"))
    ties = contacts.join(shared.where("n > 1"), "contact").where("customer_id <> first")
    people = connected_components(ties.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    sizes = people.groupBy("component").agg(F.count("*").alias("n_clientes"))
    return people.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("persona_id"), "n_clientes"
    )
