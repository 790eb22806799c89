"""Find personal data in text: patterns propose spans, checksums confirm them, context words adjust the score.

Only Spark SQL functions are used. A pattern's matches come from one extraction
and one split of the text; the lengths of the pieces give the positions, and
the piece before a match is its context. Patterns use possessive repeats and
start only where a longer match could not have begun earlier, so one pass over
a text takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256
CONTEXT_CHARS = 48
ACCEPT = 0.5
#: Words that say that the numbers after them are of another kind than those before.
OTHER = r"(?i)\b(?:order|invoice|part|item|product|model|serial|sku|ticket|case|reference|ref|tracking|phone|tel|fax)s?\b"
#: Characters of an international account number, without spaces, and the countries that use so many.
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|EG|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, countries in ACCOUNT_SIZES.items())


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check: from the right, every second digit counts double, less 9 above 9."""
    def value(d: Column, i: Column) -> Column:
        twice = d.cast("int") * 2
        return F.when(i % 2 == 0, d.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    parts = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes ISO 7064: country and check digits last, A = 10 .. Z = 35, remainder 1 by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``valid`` confirms a proposed text. A confirmed span scores ``score``, plus
    0.4 when one of the ``context`` words stands shortly before it, or before a
    list of matches that it continues; spans of at least ``ACCEPT`` are kept.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _length(low: int, high: int) -> Callable[[Column], Column]:
    return lambda hit: F.length(_digits(hit)).between(low, high)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda hit: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda hit: F.when(F.length(_digits(hit)).between(14, 19), luhn(_digits(hit))).otherwise(False), 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _length(10, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNT})(?![A-Za-z0-9])", "", mod97, 0.6, "iban|account|konto|cuenta|compte"),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", lambda hit: F.lit(True), 0.2, "ssn|social security|tax id"),
)


def _placed(gaps: Column, hits: Column, words: str) -> Column:
    """Start, end and text of each hit, from the text pieces before them, and whether one of ``words`` is near.

    A word is near if it stands within ``CONTEXT_CHARS`` before the hit. In a
    list, hits that follow each other within as many share the word before the
    first, up to one of the ``OTHER`` words. Positions are added up in blocks,
    so that a text with very many matches does not copy its whole list of spans
    for each of them.
    """
    none = F.array().cast("array<struct<start:int,end:int,hit:string,near:boolean>>")

    def state_of(at: Column, near: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), near.alias("near"), spans.alias("spans"))

    def one(state: Column, i: Column) -> Column:
        gap, hit = F.get(gaps, i), F.get(hits, i)
        start = state["at"] + F.length(gap)
        end = start + F.length(hit)
        before = F.right(gap, F.lit(CONTEXT_CHARS))
        near = before.rlike(rf"(?i)\b(?:{words})") | (state["near"] & (F.length(gap) <= CONTEXT_CHARS) & ~before.rlike(OTHER))
        span = F.struct(start.alias("start"), end.alias("end"), hit.alias("hit"), near.alias("near"))
        return state_of(end, near, F.concat(state["spans"], F.array(span)))

    def block(state: Column, b: Column) -> Column:
        last = F.least(b + BLOCK, F.size(hits)) - 1
        inner = F.aggregate(F.sequence(b, last), state_of(state["at"], state["near"], none), one)
        joined = F.transform(F.array(inner), lambda x: state_of(x["at"], x["near"], F.concat(state["spans"], x["spans"])))
        return F.get(joined, F.lit(0))

    return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1, F.lit(BLOCK)), state_of(F.lit(0), F.lit(False), none), block)["spans"]


def _accepted(kind: Kind, rank: int) -> Column:
    """The spans of one kind that pass its check and score high enough."""
    hits = F.col(f"hits_{kind.name}")
    found = F.when(F.size(hits) > 0, _placed(F.col(f"gaps_{kind.name}"), hits, kind.context))

    def scored(s: Column) -> Column:
        near = F.when(s["near"], 0.4).otherwise(0.0)
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"), (kind.score + near).alias("score"))

    kept = F.filter(F.transform(F.filter(found, lambda s: kind.valid(s["hit"])), scored), lambda s: s["score"] >= ACCEPT)
    return F.coalesce(kept, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Append ``spans``: array of (start, rank, end, kind, score), sorted; code points, end exclusive.

    Per kind, matches are leftmost and do not overlap; a match that fails its
    check is dropped and its text not tried again. ``rank`` is the kind's place
    in ``kinds``. Null and empty texts give an empty array, never null.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    none = F.array().cast("array<string>")
    hits = {f"hits_{k.name}": F.when(F.contains("body", F.lit(k.needs)), F.regexp_extract_all("body", F.lit(k.pattern), F.lit(0))).otherwise(none) for k in kinds}
    gaps = {f"gaps_{k.name}": F.when(F.size(f"hits_{k.name}") > 0, F.split("body", k.pattern, -1)) for k in kinds}
    found = rows.withColumns(hits).withColumns(gaps)
    spans = F.concat(*(_accepted(k, rank) for rank, k in enumerate(kinds)))
    found = found.select("row", F.array_sort(spans).alias("found"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "spans"]
    return found.select(*kept, F.col("found").alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in each text of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < 4)
    return found.select("doc_id", *(count(k.name).alias(f"n_{k.name}") for k in KINDS), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
