from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cleanledger.functions import cleaning as C
from cleanledger.functions import vocab as V


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def mapped(spark, values, fn):
    df = one_column(spark, values).select("v", fn("v").alias("out"))
    return {r["v"]: r["out"] for r in df.collect()}


def test_clean_nulls_trims_spaces_only_and_is_case_sensitive(spark):
    out = mapped(spark, ["  a  ", "", "NULL", "null", "N/A", "NA", "n/a", "nan", "Null", "\tx\t", " a  b "], C.clean_nulls)
    assert out["  a  "] == "a"
    assert all(out[v] is None for v in ["", "NULL", "null", "N/A", "NA"])
    assert out["n/a"] == "n/a" and out["nan"] == "nan" and out["Null"] == "Null"
    assert out["\tx\t"] == "\tx\t"
    assert out[" a  b "] == "a  b"


def test_clean_id_upper_cases_without_repair(spark):
    out = mapped(spark, [" P01000123", "c00000077", "nan", "N/A", "GUEST", "s003 "], C.clean_id)
    assert out == {" P01000123": "P01000123", "c00000077": "C00000077", "nan": "NAN", "N/A": None,
                   "GUEST": "GUEST", "s003 ": "S003"}


def test_clean_text_collapses_whitespace(spark):
    out = mapped(spark, ["  a \t\n b  ", "x\r\n\x0by", " NULL ", "Ça  va 😀"], C.clean_text)
    assert out["  a \t\n b  "] == "a b"
    assert out["x\r\n\x0by"] == "x y"
    assert out[" NULL "] is None
    assert out["Ça  va 😀"] == "Ça va 😀"


def test_match_key(spark):
    out = mapped(spark, ["???", " Decoración ", "No encaja / medidas", "Textil-Hogar", "À la ça"], C.match_key)
    assert out == {"???": "_", " Decoración ": "decoracion", "No encaja / medidas": "no_encaja_medidas",
                   "Textil-Hogar": "textil_hogar", "À la ça": "_la_a"}


def test_parse_amount_accepts_and_rejects(spark):
    good = {"62,96": "62.96", "€-119,95": "-119.95", "€-0.00": "0", " 38.37 € ": "38.37", '"24.90"': "24.9",
            "1.23455": "1.2346", "2.998": "2.998"}
    bad = ["1.181,56", "100,0,0", "+5", ".5", "5.", "1e3", "10%", "nan", "N/A", "", "12 345 678 901 234 567 890"]
    out = mapped(spark, list(good) + bad, C.parse_amount)
    for raw, value in good.items():
        assert out[raw] == Decimal(value), raw
    for raw in bad:
        assert out[raw] is None, raw


def test_parse_integer_truncates(spark):
    out = mapped(spark, ["2.998", "4,771", "-19", "-2.5", "99999999999"], C.parse_integer)
    assert out == {"2.998": 2, "4,771": 4, "-19": -19, "-2.5": -2, "99999999999": None}


def test_parse_bool(spark):
    out = mapped(spark, ["sí", "Si", "S", "TRUE", "y", "1", "N", "No", "0", "false", "quizás", "-", None], C.parse_bool)
    assert [out[v] for v in ["sí", "Si", "S", "TRUE", "y", "1"]] == [True] * 6
    assert [out[v] for v in ["N", "No", "0", "false"]] == [False] * 4
    assert out["quizás"] is None and out["-"] is None and out[None] is None


def test_parse_timestamp_layouts(spark):
    cases = {
        "2025-07-14 22:45:10": datetime(2025, 7, 14, 22, 45, 10),
        "2025/05/18": datetime(2025, 5, 18),
        "2025/05/18 01:02:03": datetime(2025, 5, 18, 1, 2, 3),
        "18/04/2023": datetime(2023, 4, 18),
        "3/1/2024 22:24:19": datetime(2024, 1, 3, 22, 24, 19),
        "  3/1/2024   22:24 ": datetime(2024, 1, 3, 22, 24),
        "17/6/25 13:52": datetime(2025, 6, 17, 13, 52),
        "23/6/71": datetime(2071, 6, 23),
        "30 de Agosto de 2022 16:16": datetime(2022, 8, 30, 16, 16),
        "14 de SETIEMBRE de 2025": datetime(2025, 9, 14),
        "10/enero/2023": datetime(2023, 1, 10),
        "2031-02-01": datetime(2031, 2, 1),
    }
    nulls = ["2025-07-14 22:45", "2024-11-28T05:15:47", "2025-13-40", "31/02/2025", "00/00/0000",
             "5 de diciembre de 2025 04:21:00", "2025-01-01 24:00:00", "2025-01-01 23:59:60", "2025-05/18",
             "3/1/2024 2:24", "NULL", "", "mañana"]
    out = mapped(spark, list(cases) + nulls, C.parse_timestamp)
    for raw, ts in cases.items():
        assert out[raw] == ts, raw
    for raw in nulls:
        assert out[raw] is None, raw


def test_parse_date_and_long_dates(spark):
    out = mapped(spark, ["27 de Agosto de 2020", "2022-04-24", "23/6/71"], C.parse_date)
    assert out == {"27 de Agosto de 2020": date(2020, 8, 27), "2022-04-24": date(2022, 4, 24),
                   "23/6/71": date(2071, 6, 23)}
    longs = mapped(spark, ["5 de diciembre de 2025 04:21", "10/enero/2023", "2023-01-10"], C.parse_long_date)
    assert longs["5 de diciembre de 2025 04:21"] == datetime(2025, 12, 5, 4, 21)
    assert longs["10/enero/2023"] == datetime(2023, 1, 10)
    assert longs["2023-01-10"] is None


def test_vocabularies(spark):
    cats = mapped(spark, ["decoración", " MUEBLES ", "textil  hogar", "Deco", "Luz"], V.map_category)
    assert cats == {"decoración": "Decoracion", " MUEBLES ": "Muebles", "textil  hogar": "Textil hogar",
                    "Deco": None, "Luz": None}
    tiers = mapped(spark, ["VIP", "silver", "Oro ", "Diamante", "Silver Plus"], V.map_tier)
    assert tiers == {"VIP": "Platino", "silver": "Plata", "Oro ": "Oro", "Diamante": None, "Silver Plus": None}
    pays = mapped(spark, ["Visa/Mastercard", "Gift card", "Tarjeta", "BIZUM", "débito"], V.map_payment)
    assert pays == {"Visa/Mastercard": "Tarjeta credito", "Gift card": "Tarjeta regalo", "Tarjeta": None,
                    "BIZUM": "Bizum", "débito": "Tarjeta debito"}


def test_return_reason_rule_order(spark):
    out = mapped(spark, ["Daño en transporte", "Otro", "Pedido equivocado", "No me gusta el color",
                         "Llegó tarde", "Talla pequeña"], V.map_return_reason)
    assert out == {"Daño en transporte": "Defecto o producto incompleto", "Otro": "Fraude o excepcion",
                   "Pedido equivocado": None, "No me gusta el color": "No cumple expectativa",
                   "Llegó tarde": "Logistica o transporte", "Talla pequeña": "Talla o medidas"}


def test_offers(spark):
    out = mapped(spark, ["Muebles", "Iluminacion", "Textil hogar", "muebles", None], V.suggest_offer)
    assert out["Muebles"] == "10% en montaje y envio premium"
    assert out["muebles"] == out[None] == "Campania de reactivacion personalizada"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_cleaners_total_and_idempotent(spark, values):
    df = one_column(spark, values).select(
        "v", C.clean_text("v").alias("t"), C.parse_amount("v").alias("a"), C.parse_timestamp("v").alias("ts"),
        C.match_key("v").alias("k"),
    )
    twice = df.select("t", C.clean_text("t").alias("t2"), "k", C.match_key("k").alias("k2")).collect()
    for r in twice:
        assert r["t"] == r["t2"]
        assert r["k"] == r["k2"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False), min_size=1, max_size=10))
def test_amount_format_round_trip(spark, values):
    texts = [f"{v:.2f}".replace(".", ",") for v in values] + [f"€{v:.2f}" for v in values]
    out = mapped(spark, texts, C.parse_amount)
    for v in values:
        assert out[f"{v:.2f}".replace(".", ",")] == v
        assert out[f"€{v:.2f}"] == v


@pytest.mark.parametrize("fn", [C.clean_text, C.parse_amount, C.parse_timestamp, C.match_key])
def test_plan_has_no_python_evaluation(spark, fn):
    plan = one_column(spark, ["x"]).select(fn("v"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
