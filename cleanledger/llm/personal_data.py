"""Finding personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and words that announce an account or a secret. A small parser per
kind then expands an anchor to its boundaries and checks what it found, so the
cost follows the length of the text and not the number of patterns.

Kinds: `email`, `ip`, `card` (12 to 19 digits with a valid check digit) and
`phone` (international, 9 to 15 digits); and `account` (a valid IBAN, or an
identifier after words such as "account" or "token") and `login` (user name and
password in a URL).
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from itertools import product

from pyspark.sql import DataFrame

from cleanledger.llm.texts import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
CUES = ("iban", "account", "acct", "token", "api_key", "api key", "apikey", "password", "passwd", "secret", "ssn", "passport")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# From a cue to its identifier: by a sign, as in "token: x", or by a plain space, as in "account number x".
GAP = re.compile(
    r"(?:\s?(?:number|no\.?|id|key))?[\"']?(?:\s{0,3}([:=#]){1,2}\s{0,3}|\s{1,3}(?:is\s)?)[\"']?(?=[A-Z0-9])", re.IGNORECASE | re.ASCII
)
IDENTIFIER = re.compile(r"(?=[A-Za-z_/+-]*[0-9])[A-Za-z0-9][A-Za-z0-9_/+-]{5,}")
DATE = r"(?:19|20)[0-9]{2}[ -][0-9]{2}[ -][0-9]{2}\b"
DIGITS = re.compile(rf"(?!{DATE})(?:[0-9]{{6,}}(?:-[0-9]+)*|[0-9]{{2,5}}(?:[ -][0-9]{{2,}})+)(?![A-Za-z0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Z0-9]){11,30}", re.IGNORECASE | re.ASCII)
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the ones before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_end(text: str, start: int) -> int:
    """Where the IBAN that starts here ends, 0 if there is none. Its characters
    may stand in groups; their number and the check digits must be right."""
    size = IBAN_SIZES.get(text[start : start + 2].upper())
    if not size or not (m := IBAN.match(text, start)):
        return 0
    places = [i for i, c in enumerate(m[0], start) if c.isalnum()]
    if len(places) < size or text[places[size - 1] + 1 :][:1].isalnum():
        return 0
    signs = "".join(text[i] for i in places[:size])
    valid = int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1
    return places[size - 1] + 1 if valid else 0


def account(text: str, cue: int, at: int) -> tuple[int, int] | None:
    """The identifier announced by the cue that starts at `cue` and ends before
    `at`. After a plain space only an IBAN or a number is taken for one."""
    gap = GAP.match(text, at)
    if not gap or not gap[1] and text[max(0, cue - 1) : cue].isalpha():
        return None
    start = gap.end()
    forms = (DIGITS, IDENTIFIER) if gap[1] else (DIGITS,)
    ends = [m.end() for form in forms if (m := form.match(text, start)) and sum(c.isdigit() for c in m[0]) >= (6 if form is DIGITS else 1)]
    end = iban_end(text, start) or max(ends, default=0)
    return (start, end) if end else None


@lru_cache(maxsize=1)
def anchors():
    """The automaton of all anchors; its values say which parser to call."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "digit", 1))
    found.add_word("://", ("scheme", 3))
    for cue in CUES:
        for form in product(*({c, c.upper()} for c in cue)):
            found.add_word("".join(form), ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data, by start and then by kind.

    Spans of one kind don't overlap; spans of different kinds may.
    """
    spans: list[Span] = []
    email_end = dotted_end = number_end = account_end = 0
    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= dotted_end:
                dotted_end = DOTTED.match(text, at).end()
                spans += addresses(text, at, dotted_end)
            if at >= number_end and (m := NUMBER.match(text, at)):
                number_end = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", at, number_end))
            if at - 2 >= account_end and "A" <= text[at - 1] <= "Z" and not text[max(0, at - 3) : at - 2].isalnum():
                if end := iban_end(text, at - 2):
                    account_end = end
                    spans.append(("account", at - 2, end))
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                email_end = m.end()
                spans.append(("email", start, email_end))
        elif anchor == "+":
            if (m := PHONE.match(text, at)) and 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", at, m.end()))
        elif anchor == "scheme":
            if m := LOGIN.match(text, last + 1):
                spans.append(("login", *m.span()))
        elif at >= account_end and (span := account(text, at, last + 1)):
            account_end = span[1]
            spans.append(("account", *span))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def addresses(text: str, start: int, end: int) -> list[Span]:
    """The IP addresses in a chain of numbers joined by dots: four numbers
    each, from the left, none above 255."""
    parts = text[start:end].split(".")
    spans = []
    for k in range(0, len(parts) - 3, 4):
        four = parts[k : k + 4]
        size = sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
            spans.append(("ip", start, start + size))
        start += size + 1
    return spans


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind, as in `<email>`.
    Overlapping spans are replaced together, by the kind of the first."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document the number of spans of each base kind, the SHA-256 of the
    base spans and all spans, written `kind:start:end` in code points.
    A null text counts as empty."""

    def prepare():
        def report(texts):
            found = [find_spans(t or "") for t in texts]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            counts = {f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in BASE_KINDS}
            digests = [sha256(written(spans).encode()).hexdigest() for spans in base]
            return counts | {"base_sha256": digests, "spans": [written(s) for s in found]}

        return report

    added = ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string"
    return map_texts(docs, prepare, added, text=text, keep=[doc_id])


def mask_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in the text masked.
    Null texts stay null."""

    def prepare():
        return lambda texts: {text: [t and mask(t, find_spans(t)) for t in texts]}

    return map_texts(docs, prepare, f"`{text}` string", text=text).select(*docs.columns)
