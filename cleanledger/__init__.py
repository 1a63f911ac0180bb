"""cleanledger: Spark DataFrame operators that turn raw retail exports into
trusted tables: cleaning, data contracts, a signed transaction fact, customer
and product features, churn scoring, governed measures and reactivation lists.
"""

__version__ = "0.1.0"
