r"""Personal data in texts: e-mail and IP addresses, card and phone numbers, bank accounts.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for IBANs) and number
ranges confirm them, and words before a span raise its score. Everything is expressed with
DataFrame functions.

The expressions use possessive repeats and start at the edge of a run of characters. They find
what the plain forms find (given with each kind) in time proportional to the text, however long
a run is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
# Characters of an IBAN by country: what follows after a space is not taken for a part of it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # [A-Z]{2}[0-9]{2}(\x20?[A-Z0-9]){11,30}, as long as the country has it; any length for other countries
    "iban": (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
             + "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_COUNTRIES.items())
             + rf"|(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}})(?![A-Za-z0-9])"),
}
# Words that make a kind likelier when they stand shortly before it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|host|server|address|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(phone|call|tel|mobile|fax|contact)\b",
    "iban": r"(?i)\b(iban|account|bank|transfer)\b",
}
CONTEXT_CHARS = 60


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(char: Column, place: Column) -> Column:
        number = char.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(number > 9, number - 9).otherwise(number)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN without spaces passes the mod-97 check."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    values = F.transform(F.split(moved, ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, x: (rest * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(14, 19) & luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    if kind == "iban":
        return mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind as structs of start, order, end, kind and score."""
    pattern = F.lit(PATTERNS[kind])
    # The text is what stands between the matches and the matches in turn; their lengths give places.
    between = F.split(text, PATTERNS[kind], -1)
    parts = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), between, lambda found, before: F.struct(
        found.alias("found"), F.right(before, F.lit(CONTEXT_CHARS)).alias("before"), F.length(before).alias("gap")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.length(part["found"])
        checked = 0.6 if kind in ("card", "iban") else 0.4
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        (F.lit(checked) + F.when(part["before"].rlike(CONTEXT[kind]), 0.4).otherwise(0.0)).alias("score"))
        return F.struct(end.alias("at"), F.when(_confirmed(kind, part["found"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    matched = F.filter(parts, lambda part: part["found"].isNotNull())
    return F.aggregate(matched, start, step, lambda state: state["spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per row with ``doc_id`` and ``spans``: structs of ``start`` and ``end`` (code
    points, end exclusive), ``kind`` and ``score``, by start and then in the order of ``KINDS``.
    Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", *(spans(text, kind).alias(kind) for kind in KINDS))
    return found.select("doc_id", F.array_sort(F.concat(*KINDS)).alias("spans"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
