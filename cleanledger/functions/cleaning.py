"""Column cleaners for raw text exports.

Each cleaner takes a column name and returns a Column built only from Spark's
built-in expressions, so cleaning runs inside whole-stage codegen with no
Python per row. Every parser is total: malformed input gives null, never an
error, also with ANSI mode on.

The expressions are written as SQL text and handed to Spark in one call
(`F.expr`): a date parser is a tree of ~150 nodes, and building it node by
node from Python costs one gateway round trip per node. The `*_sql` builders
take a SQL expression and return SQL text, so they compose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for "no value" in the exports (case-sensitive).
NULL_TOKENS = ("", "NULL", "null", "N/A", "NA")

# Whitespace characters collapsed by clean_text: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \t\n\r\f\x0b]+"

# Accented letters folded in match keys, and their ASCII replacements.
FOLD_FROM = "áéíóúüñ"
FOLD_TO = "aeiouun"

# Spanish month names (and the variant "setiembre") with their numbers.
SPANISH_MONTHS = {
    "enero": "01",
    "febrero": "02",
    "marzo": "03",
    "abril": "04",
    "mayo": "05",
    "junio": "06",
    "julio": "07",
    "agosto": "08",
    "septiembre": "09",
    "setiembre": "09",
    "octubre": "10",
    "noviembre": "11",
    "diciembre": "12",
}

# Words read as true and as false by parse_bool, compared on the match key.
TRUE_WORDS = ("1", "si", "s", "true", "yes", "y")
FALSE_WORDS = ("0", "no", "n", "false")

MONEY = "DECIMAL(18,4)"
AMOUNT_SHAPE = r"^-?[0-9]+([.][0-9]+)?\z"  # "$" would let a final line break through

# Amounts with thousands marks, as in 1.181,56 and 1.234.567.
THOUSANDS_SHAPE = r"^-?[0-9]{1,3}([.][0-9]{3})+(,[0-9]+)?\z"

# Numeric date layouts, tried in order on the cleaned text: the shape each
# must fit, and how a fitting value is rewritten to "yyyy-M-d HH:mm:ss".
# Day comes before month; two-digit years are 2000-2099.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    ("^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$", "$1-$2-$3 $4:$5:$6"),  # yyyy-MM-dd HH:mm:ss
    ("^([0-9]{4})-([0-9]{2})-([0-9]{2})$", "$1-$2-$3 00:00:00"),  # yyyy-MM-dd
    ("^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$", "$1-$2-$3 $4:$5:$6"),  # yyyy/MM/dd HH:mm:ss
    ("^([0-9]{4})/([0-9]{2})/([0-9]{2})$", "$1-$2-$3 00:00:00"),  # yyyy/MM/dd
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$", "$3-$2-$1 $4:$5:$6"),  # d/M/yyyy HH:mm:ss
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$", "$3-$2-$1 $4:$5:00"),  # d/M/yyyy HH:mm
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1 00:00:00"),  # d/M/yyyy
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})$", "20$3-$2-$1 $4:$5:00"),  # d/M/yy HH:mm
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", "20$3-$2-$1 00:00:00"),  # d/M/yy
)
# Layouts a Spanish long date must fit once month names became numbers.
LONG_DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$", "$3-$2-$1 $4:$5:00"),  # d/M/yyyy HH:mm
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1 00:00:00"),  # d/M/yyyy
)
CANONICAL_LAYOUT = "yyyy-M-d HH:mm:ss"
CANONICAL_SHAPE = DATE_LAYOUTS[0][0]  # needs no rewriting
SPANISH_PREFIX = "^([0-9]{1,2}) de ([0-9]{2}) de ([0-9]{4})"
NUMERIC_DATE_SHAPES = tuple(shape for shape, _ in DATE_LAYOUTS)


# ---------------------------------------------------------------- SQL text


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lits(values) -> str:
    return ", ".join(lit(v) for v in values)


def clean_nulls_sql(x: str) -> str:
    return f"CASE WHEN trim({x}) IN ({lits(NULL_TOKENS)}) THEN NULL ELSE trim({x}) END"


def clean_id_sql(x: str) -> str:
    return f"upper({clean_nulls_sql(x)})"


def clean_text_sql(x: str) -> str:
    # Most texts have single spaces alone; finding that out is much cheaper than a regular expression.
    untidy = " OR ".join(f"contains({x}, {lit(w)})" for w in ("  ", "\t", "\n", "\r", "\f", "\x0b"))
    return clean_nulls_sql(f"(CASE WHEN {untidy} THEN regexp_replace({x}, {lit(WHITESPACE_CLASS)}, ' ') ELSE {x} END)")


def match_key_sql(x: str, cleaned: bool = False) -> str:
    text = x if cleaned else clean_text_sql(x)
    return f"regexp_replace(translate(lower({text}), {lit(FOLD_FROM)}, {lit(FOLD_TO)}), '[^a-z0-9]+', '_')"


def clean_email_sql(x: str) -> str:
    return f"lower({clean_text_sql(x)})"


def parse_amount_sql(x: str, thousands: bool = False) -> str:
    """With `thousands`, texts that are no plain amount may have thousands marks."""
    stripped = f"translate({clean_nulls_sql(x)}, '€ \"', '')"
    text = (
        f"(CASE WHEN instr({stripped}, ',') > 0 AND instr({stripped}, '.') = 0 "
        f"THEN translate({stripped}, ',', '.') ELSE {stripped} END)"
    )
    marked = (
        f"WHEN {stripped} RLIKE {lit(THOUSANDS_SHAPE)} THEN try_cast(translate({stripped}, ',.', '.') AS {MONEY}) "
        if thousands else ""
    )
    # Plain amounts come first, so that the usual text is not rewritten before it is read.
    return (
        f"CASE WHEN {x} RLIKE {lit(AMOUNT_SHAPE)} THEN try_cast({x} AS {MONEY}) "
        f"WHEN {text} RLIKE {lit(AMOUNT_SHAPE)} THEN try_cast({text} AS {MONEY}) {marked}END"
    )


def parse_bool_sql(x: str) -> str:
    key = match_key_sql(x)
    return f"CASE WHEN {key} IN ({lits(TRUE_WORDS)}) THEN true WHEN {key} IN ({lits(FALSE_WORDS)}) THEN false END"


def _rewrite_sql(text: str, layouts, otherwise: str = "NULL") -> str:
    """Canonical "yyyy-M-d HH:mm:ss" text from the first layout whose shape fits."""
    branches = " ".join(
        f"WHEN {text} RLIKE {lit(shape)} THEN "
        + (text if shape == CANONICAL_SHAPE else f"regexp_replace({text}, {lit(shape)}, {lit(target)})")
        for shape, target in layouts
    )
    return f"CASE {branches} ELSE {otherwise} END"


def spanish_to_numeric_sql(text: str) -> str:
    """Lower-case text with Spanish month names replaced by month numbers and a
    leading 'D de MM de YYYY' rewritten as 'D/MM/YYYY'."""
    out = f"lower({text})"
    for name, number in SPANISH_MONTHS.items():
        out = f"replace({out}, {lit(name)}, {lit(number)})"
    return f"regexp_replace({out}, {lit(SPANISH_PREFIX)}, '$1/$2/$3')"


def _to_timestamp_sql(canonical: str) -> str:
    # The parser is strict: impossible dates and times give null.
    return f"try_to_timestamp({canonical}, {lit(CANONICAL_LAYOUT)})"


def parse_long_date_sql(x: str, cleaned: bool = False) -> str:
    text = x if cleaned else clean_text_sql(x)
    return _to_timestamp_sql(_rewrite_sql(spanish_to_numeric_sql(text), LONG_DATE_LAYOUTS))


def parse_timestamp_sql(x: str, cleaned: bool = False) -> str:
    text = x if cleaned else f"({clean_text_sql(x)})"
    long_date = _rewrite_sql(spanish_to_numeric_sql(text), LONG_DATE_LAYOUTS)
    return _to_timestamp_sql(_rewrite_sql(text, DATE_LAYOUTS, long_date))


def fits_numeric_layout_sql(x: str) -> str:
    text = clean_text_sql(x)
    return "(" + " OR ".join(f"coalesce({text} RLIKE {lit(s)}, false)" for s in NUMERIC_DATE_SHAPES) + ")"


# ---------------------------------------------------------------- Columns


def _name(c: str) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name; name an expression first with withColumn or alias")
    return quote(c)


def clean_nulls(c: str) -> Column:
    """Trim outer spaces; the null tokens become null."""
    return F.expr(clean_nulls_sql(_name(c)))


def clean_id(c: str) -> Column:
    """clean_nulls, then upper case. No prefix or typo repair."""
    return F.expr(clean_id_sql(_name(c)))


def clean_text(c: str) -> Column:
    """Collapse whitespace runs to one space, then clean_nulls."""
    return F.expr(clean_text_sql(_name(c)))


def match_key(c: str) -> Column:
    """Lower-case ASCII key used to look labels up in vocabularies."""
    return F.expr(match_key_sql(_name(c)))


def clean_email(c: str) -> Column:
    """clean_text, lower-cased. Not validated."""
    return F.expr(clean_email_sql(_name(c)))


def parse_amount(c: str) -> Column:
    """Money or quantity text to decimal(18,4), rounded half up.

    Accepts an optional minus, digits and an optional fraction, after removing
    euro signs, spaces and double quotes; a comma is the decimal mark only when
    there is no dot. Thousands marks, exponents, signs other than minus and
    anything else give null, as does a value that does not fit.
    """
    return F.expr(parse_amount_sql(_name(c)))


def parse_number(c: str) -> Column:
    """parse_amount as a double, for rates, sizes and coordinates."""
    return F.expr(f"CAST({parse_amount_sql(_name(c))} AS DOUBLE)")


def parse_integer(c: str) -> Column:
    """parse_amount truncated toward zero; null outside the int range."""
    return F.expr(f"try_cast({parse_amount_sql(_name(c))} AS INT)")


def parse_bool(c: str) -> Column:
    """Spanish or English yes/no words to a boolean; anything else is null."""
    return F.expr(parse_bool_sql(_name(c)))


def parse_long_date(c: str, cleaned: bool = False) -> Column:
    """Spanish long dates ('14 de septiembre de 2025 [HH:mm]') and numeric
    dates with a month name ('10/enero/2023') to a timestamp."""
    return F.expr(parse_long_date_sql(_name(c), cleaned))


def fits_numeric_layout(c: str) -> Column:
    """True when the cleaned text has the shape of one of the numeric layouts."""
    return F.expr(fits_numeric_layout_sql(_name(c)))


def parse_timestamp(c: str, cleaned: bool = False) -> Column:
    """Event-time text to a timestamp (session time zone, no zone in the text).

    The first numeric layout whose shape fits decides, day before month; text
    that fits none is tried as a Spanish long date. Impossible dates and times
    give null. `cleaned=True` skips clean_text for input that already had it.
    """
    return F.expr(parse_timestamp_sql(_name(c), cleaned))


def parse_date(c: str, cleaned: bool = False) -> Column:
    """parse_timestamp with the time of day dropped."""
    return F.expr(f"CAST({parse_timestamp_sql(_name(c), cleaned)} AS DATE)")


def parse_ok(raw: str, parsed: Column) -> Column:
    """True when the raw value is missing or its parsed value is present."""
    return F.col(raw).isNull() | parsed.isNotNull()
