"""Personal data in text, against a plain Python search with the same definitions."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from contrail.llm.privacy import find_personal_data, personal_data, span_list

BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def _valid(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def base_spans(text):
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p) in enumerate(BASE) for m in re.finditer(p, text or "") if _valid(kind, m.group(0))]
    return ",".join(x[2] for x in sorted(found))


# Made-up addresses, numbers and near misses.
ODD = [
    None, "", "plain words", "a@b.c_x@d.e and x@y", "mail é ann.b+c@mail.example.com.", "@a.b a@b..c a@b.c. %@a-.-", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.004 0255.0.0.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 5 4111111111111111", "+1 (988) 555-2485 +1 2 +12345678901234567 ++44 20 7946 0958-",
    "𝄞𝄞 a@b.cc 10.0.0.1", "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789 but order 123-45-6789", "a@b.c" * 700, "x" * 8_000 + "@", "1" * 8_000, "9.9.9.9 " * 600, "a@b" + ".c" * 8_000,
]


def test_base_kinds_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "kept", 1.5) for i, t in enumerate(ODD)], "doc_id long, text string, Spans string, hits_email double")
    out = find_personal_data(docs)
    assert out.columns == ["doc_id", "text", "hits_email", "spans"]
    for r in out.collect():
        got = ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["rank"] < 4)
        assert got == base_spans(r["text"]), (r["text"] or "")[:60]
    extra = {r["doc_id"]: [s["kind"] for s in r["spans"] if s["rank"] >= 4] for r in out.collect()}
    assert extra[10] == ["iban"] and extra[11] == ["national_id"]
    assert sum(map(len, extra.values())) == 2


def found_texts(spark, texts, kind):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[r["text"][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == kind] for r in find_personal_data(docs).orderBy("doc_id").collect()]


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up sentences around the usual sample account numbers.
    texts = ["IBAN DE89370400440532013000 BIC COBADEFFXXX", "IBAN DE89 3704 0044 0532 0130 00 12 May", "NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32 OK", "DE893704004405320130001 DE89 3704 0044 0532 0130"]
    assert found_texts(spark, texts, "iban") == [["DE89370400440532013000"], ["DE89 3704 0044 0532 0130 00"], ["NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"], []]


def test_context_reaches_all_ids_of_a_list(spark):
    # Made-up numbers.
    ids = [f"{100 + i}-45-6789" for i in range(500)]
    texts = ["SSN: 123-45-6789, 219-09-1234", "SSN\nAda 123-45-6789\nBen 219-09-1234", "SSN\n" + "\n".join(ids), "order 123-45-6789, 219-09-1234", "SSN 123-45-6789" + " and so on" * 6 + " 219-09-1234"]
    assert found_texts(spark, texts, "national_id") == [["123-45-6789", "219-09-1234"]] * 2 + [ids, [], ["123-45-6789"]]


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r["doc_id"] is not None, r["doc_id"], hashlib.sha256(base_spans(r["text"]).encode()).hexdigest()) for r in docs)
    got = sorted((r["doc_id"] is not None, r["doc_id"], r["base_sha256"]) for r in personal_data(spark, odd_dir).collect())
    assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).select(span_list(F.col("spans"))).collect() == []
