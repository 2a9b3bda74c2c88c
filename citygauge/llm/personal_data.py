"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table
from citygauge.llm.words import bound

# How many signs an IBAN has in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def iban_of(length: int, countries: str) -> str:
    """The pattern of these countries' IBANs, in groups of four signs or without blanks."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


# Possessive repeats and the look-behinds change no match; they keep long texts from being searched again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(iban_of(*kind) for kind in IBAN_LENGTHS.items())})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+.-])0[0-9](?:[\x20.-]?[0-9]{2}){4}(?![0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")

# How sure a confirmed pattern is by itself, and what a context word in the letters before it adds.
CONFIDENCE = {"email": 0.9, "ip": 0.8, "card": 0.8, "phone": 0.8, "iban": 0.8, "local_phone": 0.4}
CONTEXT_WORDS = {
    "email": "mail|contact|write", "ip": "ip|server|host|address", "card": "card|visa|credit|carte|karte|tarjeta",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank|konto|compte|cuenta", "local_phone": "phone|call|tel|mobile|fax",
}
CONTEXT_LETTERS = 40
CONTEXT_BONUS = 0.1
LOCAL_PHONE_BONUS = 0.4
# Spans under this score are dropped.  Kinds whose confidence is higher need no context.
LEAST_SCORE = 0.7


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def add(total: Column, n: Column) -> Column:
        digit = F.substring(number, -n, F.lit(1)).cast("int")
        double = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(n % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The account number's check: its first four signs moved to the end, letters as 10 to 35, modulo 97 is 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        return F.when(sign.rlike("[0-9]"), rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + F.ascii(sign) - 55) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(F.filter(F.split(moved, ""), lambda s: s != ""), F.lit(0), add) == 1)


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits(match)).between(12, 19), passes_luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return passes_mod_97(match) if kind == "iban" else F.lit(True)


def found_spans(kind: str, order: int) -> Column:
    """Confirmed spans of a kind in the column ``text``."""
    matches = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0)).alias("found")
    return bound(F.struct(matches, F.split("text", PATTERNS[kind], -1).alias("between")), lambda cut: placed_spans(kind, order, cut))


def placed_spans(kind: str, order: int, cut: Column) -> Column:
    """Spans from a text's matches (``found``) and what stands around them (``between``)."""

    def place(state: Column, n: Column) -> Column:
        match = F.get(cut["found"], n)
        start = state["end"] + F.length(F.get(cut["between"], n))
        end = start + F.length(match)
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), match.alias("match")))).alias("spans"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))
    count = F.size(cut["found"])
    placed = F.when(count > 0, F.aggregate(F.sequence(F.lit(0), count - 1), none, place, lambda state: state["spans"])).otherwise(none["spans"])

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_LETTERS, F.lit(0))
        before = F.lower(F.substring(F.col("text"), first + 1, span["start"] - first))
        bonus = LOCAL_PHONE_BONUS if kind == "local_phone" else CONTEXT_BONUS
        score = CONFIDENCE[kind] + F.when(before.rlike(rf"\b(?:{CONTEXT_WORDS[kind]})"), bonus).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), span["end"].alias("end"), score.alias("score"))

    return F.filter(F.transform(F.filter(placed, lambda span: is_valid(kind, span["match"])), scored), lambda span: span["score"] >= LEAST_SCORE)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans) for every row: start, end (exclusive), kind and score of each span, in text order.

    Positions count code points.  Null and empty texts have no spans.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = F.array_sort(F.concat(*[found_spans(kind, order) for order, kind in enumerate(PATTERNS)]))
    return texts.select("doc_id", spans.alias("spans"))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
