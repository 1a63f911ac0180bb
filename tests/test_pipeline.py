"""Jobs that read and write files: CSV reading, landing audit, the medallion
refresh, classification with a plug-in model and the streaming builds."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cleanledger.plans import queries as Q


def test_features_do_not_depend_on_partitioning(spark, sf0001):
    from cleanledger.operators import features

    fact = Q.fact_rows(spark, sf0001)
    one = features.customer_features(fact.coalesce(1))
    many = features.customer_features(fact.repartition(7, "doc_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
