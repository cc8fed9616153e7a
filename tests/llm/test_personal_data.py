"""Personal data found from anchors, against plain regular expressions. All data here is made up for the test."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyfold.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, span_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(text):
    total = 0
    for i, d in enumerate(int(c) for c in reversed(text) if c.isdigit()):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def plain(text):
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m.split(".")),
             "card": lambda m: 14 <= sum(c.isdigit() for c in m) <= 19 and luhn(m),
             "phone": lambda m: 10 <= sum(c.isdigit() for c in m) <= 15}
    return sorted((m.start(), BASE_KINDS.index(k), m.end(), k) for k, p in PATTERNS.items()
                  for m in re.finditer(p, text) if valid[k](m[0]))


def base(text):
    return [(s, BASE_KINDS.index(k), e, k) for s, e, k in find_spans(text) if k in BASE_KINDS]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("a._@+-1 2345(é)0"), max_size=60))
def test_bounds_equal_the_patterns(text):
    assert base(text) == plain(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a@b.co", "x@y", ".c", "@", "_z@q.r", "1.2.3.4", "256.1", ".5", "4111 1111 1111 1111", "-",
                                 " ", "+49 (30) 123-4567", "+", "é", "00000000000000", "9" * 30]), max_size=12))
def test_joined_pieces_equal_the_patterns(parts):
    text = "".join(parts)
    assert base(text) == plain(text)


def kinds(text):
    return {k: text[s:e] for s, e, k in find_spans(text)}


def test_cues_add_spans():
    assert kinds("Ask at 12 Green Hill Road today")["address"] == "12 Green Hill Road"
    assert kinds("IBAN: GB82 WEST 1234 5698 7654 32.")["account"] == "GB82 WEST 1234 5698 7654 32"
    assert "account" not in kinds("IBAN: GB83 WEST 1234 5698 7654 32.")
    assert kinds("see ftp://ann:pw@host.example/x now")["url"] == "ftp://ann:pw@host.example/x"
    assert kinds("the road to https://host.example/x, on account of rain") == {}


def test_identifiers_in_their_usual_forms():
    # All numbers are made up for the test.
    for text, found in {
        "SSN: 123-45-6789.": "123-45-6789", "ssn 123 45 6789": "123 45 6789", "SSN is 123456789": "123456789",
        "tax id 12-3456789": "12-3456789", "Tax ID: 12 345 678 901": "12 345 678 901", "Tax ID No. DE123456789": "DE123456789",
        "passport number: C01X00T47": "C01X00T47", "Passport No. AB 1234567, valid": "AB 1234567",
        "account 1234 5678 9012": "1234 5678 9012", "Account Number: 1234-5678-90": "1234-5678-90", "acct 12-34-56 12345678": "12-34-56 12345678",
    }.items():
        assert kinds(text).get("account") == found, text
    for text in ("SSN: 000-12-3456", "ssn 123-45-678", "account 2024-05-06", "passport OFFICE", "tax id 12-34", "account of 1234 5678"):
        assert "account" not in kinds(text), text


def test_odd_rows(spark):
    texts = [None, "", "x" * 200_000 + "a@b.co", "a@b.co", "a@b.co", "9" * 50_000]
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)] + [(None, "a@b.co", "n")], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert len(got) == 7
    assert got[0].base_sha256 == got[1].base_sha256 == hashlib.sha256(b"").hexdigest() and got[0].spans == ""
    assert got[2].spans == "email:0:200006" and got[3].spans == got[4].spans == "email:0:6"
    assert got[3].base_sha256 == hashlib.sha256(b"email:0:6").hexdigest()
    assert find_personal_data(df.limit(0)).count() == 0
    assert span_text([]) == ""
