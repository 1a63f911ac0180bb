"""Jobs that use what a stored table allows: IDs in one write, contracts counted
while saving, and labels found through an index."""

import random

import pytest

from cleanledger.operators import contracts
from cleanledger.operators.keys import number_stored_rows


def _stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_stored_rows_are_numbered_in_order_with_a_large_tied_group(spark, tmp_path):
    data = [("b", None), (None, "1"), ("a", "2"), ("a", None), ("\u00e9", ""), ("", "0")] * 20 + [("hot", "x")] * 300
    stored = _stored(spark.createDataFrame(data, "k1 string, k2 string").repartition(5), tmp_path / "rows")
    numbered = number_stored_rows(stored, ["k1", "k2"], rows_per_range=10)
    got = sorted(numbered.collect(), key=lambda r: r["fact_id"])
    assert [r["fact_id"] for r in got] == [f"F{i:06d}" for i in range(1, len(data) + 1)]
    want = sorted(data, key=lambda t: (t[0] is not None, t[0] or "", t[1] is not None, t[1] or ""))
    assert [(r["k1"], r["k2"]) for r in got] == want
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan  # no checkpoint lies between the table and the result
    again = sorted(number_stored_rows(stored, ["k1", "k2"], rows_per_range=10).collect(), key=lambda r: r["fact_id"])
    assert again == got


@pytest.mark.parametrize("data", [[], [("only",)]])
def test_numbering_of_hardly_any_rows(spark, tmp_path, data):
    stored = _stored(spark.createDataFrame(data, "k string"), tmp_path / "rows")
    assert [r["fact_id"] for r in number_stored_rows(stored, ["k"]).collect()] == ["F000001"] * len(data)


def test_contract_counted_while_saving_equals_a_scan(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c"), (90, "a")], "n int, s string")
    suite = contracts.Suite("made_up", (
        contracts.not_null("n"), contracts.unique("n"), contracts.between("n", 0, 50, 0.7), contracts.in_set("s", ("a", "b")),
    ))
    for part in (df, df.limit(0)):
        path = tmp_path / str(part.isEmpty())
        saved, report = contracts.validate_while_saving(part, suite, lambda rows: _stored(rows, path))
        assert sorted(saved.collect(), key=str) == sorted(part.collect(), key=str)
        assert sorted(report.collect()) == sorted(contracts.validate(part, suite).collect())
    one = contracts.Suite("made_up", (contracts.unique("n"),))
    _, report = contracts.validate_while_saving(df, one, lambda rows: _stored(rows, tmp_path / "unique"))
    assert report.first()["unexpected_count"] == 2


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
