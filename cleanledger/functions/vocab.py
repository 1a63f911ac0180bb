"""Closed vocabularies: canonical labels and the match keys that map to them.

A vocabulary is plain data (label -> keys). `map_label` turns it into one
CASE expression on the match key, so it stays a JVM expression. Return reasons
use ordered substring rules instead: the first rule that matches wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanledger.functions.cleaning import lit, lits, match_key_sql, quote

# Product categories: canonical label and its match keys.
CATEGORIES: dict[str, tuple[str, ...]] = {
    "Decoracion": ("decoracion",),
    "Iluminacion": ("iluminacion",),
    "Muebles": ("muebles",),
    "Textil hogar": ("textil_hogar",),
}

# Loyalty tiers: canonical label and its Spanish and English match keys.
TIERS: dict[str, tuple[str, ...]] = {
    "Bronce": ("bronce", "bronze"),
    "Plata": ("plata", "silver"),
    "Oro": ("oro", "gold"),
    "Platino": ("platino", "platinum", "vip"),
}

# Payment and refund methods: canonical label and its match keys.
PAYMENTS: dict[str, tuple[str, ...]] = {
    "Tarjeta credito": ("visa_mastercard", "tarjeta_credito", "credit_card", "cc"),
    "Tarjeta debito": ("tarjeta_debito", "debit_card", "dc", "debito"),
    "Efectivo": ("efectivo", "cash", "contado"),
    "Tarjeta regalo": ("tarjeta_regalo", "giftcard", "gift_card"),
    "Vale o cupon": ("vale", "vale_devolucion", "voucher", "cupon"),
    "Bizum": ("bizum",),
    "Financiacion": ("financiacion", "financing", "aplazado"),
}

# Return reasons: ordered rules of (label, substrings of the match key).
RETURN_REASON_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Talla o medidas", ("medida", "encaja", "talla")),
    ("Defecto o producto incompleto", ("defect", "pieza", "incompleto", "dano")),
    ("No cumple expectativa", ("gusto", "color", "expectativa")),
    ("Cambio de opinion", ("opinion",)),
    ("Logistica o transporte", ("tarde", "transporte", "envio", "logistica")),
    ("Fraude o excepcion", ("fraude", "otro")),
)

# Reactivation offers per canonical category, and the offer for anything else.
OFFERS: dict[str, str] = {
    "Muebles": "10% en montaje y envio premium",
    "Iluminacion": "Pack iluminacion con envio gratuito",
    "Textil hogar": "Renovacion textil con descuento VIP",
}
DEFAULT_OFFER = "Campania de reactivacion personalizada"


def lookup_sql(key: str, vocabulary: Mapping[str, Sequence[str]]) -> str:
    """Label of a key expression; null for unknown or null keys."""
    branches = " ".join(f"WHEN {key} IN ({lits(keys)}) THEN {lit(label)}" for label, keys in vocabulary.items())
    return f"CASE {branches} END"


def first_matching_rule_sql(key: str, rules: Sequence[tuple[str, Sequence[str]]]) -> str:
    """Label of the first rule with a substring occurring in the key."""
    branches = " ".join(
        "WHEN " + " OR ".join(f"instr({key}, {lit(n)}) > 0" for n in needles) + f" THEN {lit(label)}"
        for label, needles in rules
    )
    return f"CASE {branches} END"


def map_label(c: str, vocabulary: Mapping[str, Sequence[str]]) -> Column:
    """Exact match of the match key against a vocabulary."""
    return F.expr(lookup_sql(f"({match_key_sql(quote(c))})", vocabulary))


def map_category(c: str) -> Column:
    return map_label(c, CATEGORIES)


def map_tier(c: str) -> Column:
    return map_label(c, TIERS)


def map_payment(c: str) -> Column:
    return map_label(c, PAYMENTS)


def map_return_reason(c: str, rules=RETURN_REASON_RULES) -> Column:
    return F.expr(first_matching_rule_sql(f"({match_key_sql(quote(c))})", rules))


def suggest_offer(category: str, offers: Mapping[str, str] = OFFERS, default: str = DEFAULT_OFFER) -> Column:
    """Offer for a preferred category: exact, case-sensitive lookup with a default."""
    branches = " ".join(f"WHEN {quote(category)} = {lit(k)} THEN {lit(v)}" for k, v in offers.items())
    return F.expr(f"CASE {branches} ELSE {lit(default)} END")
