"""Find personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, plus signs, schemes and cue words such
as "iban" or "street". A small parser for each kind then expands from the anchor to the exact bounds and
validates what it found, so the text between anchors is never parsed.

Kinds: email, ip, card (Luhn), phone; and what the anchors add: url (an address that carries a user name,
or mailto: and tel: links), account (a cue followed by 6 to 17 digits, a valid IBAN, or the cue's own identifier
as it is usually written: account, social security, tax and passport numbers) and address (house number, names, street word). Spans are code points, end exclusive. Null and empty texts have none.
Every row is judged alone, so repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "address")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"(?:mailto:|tel:)[^\s<>\"']+|[a-z]+://[^\s<>\"'/@:]+(?::[^\s<>\"'/@]*)?@[^\s<>\"']+", re.I)
_AFTER_CUE = r"(?i:\s*(?:number|no\.?|nr\.?|id|is))?\s*[:#=]?\s*(%s)(?![A-Za-z0-9]|-[0-9])"
_ACCOUNT = re.compile(_AFTER_CUE.replace("|-[0-9]", "") % r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}|[0-9]{6,17}")
_GROUPED = r"[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{8}|[0-9]{3,6}(?:[ -][0-9]{3,6}){1,4}(?:[ -][0-9]{1,2})?"
_SOCIAL = r"(?!000|666|9)[0-9]{3}([ -])(?!00)[0-9]{2}\2(?!0000)[0-9]{4}"
_TAX = (r"[0-9]{2}-[0-9]{7}|[0-9]{3}([ -])[0-9]{2}\2[0-9]{4}|[0-9]{2} [0-9]{3} [0-9]{3} [0-9]{3}|[0-9]{5} [0-9]{5}"
        r"|[0-9]{2,3}/[0-9]{3,4}/[0-9]{4,5}|[A-Z]{2} ?[0-9]{8,12}")
_PASSPORT = r"(?=(?:[A-Z]*[0-9]){4})[A-Z0-9]{6,10}|[A-Z]{1,2} [0-9]{6,8}|[0-9]{2} [0-9]{2} [0-9]{6}"
# What each cue announces besides plain digits and IBANs.
_IDENTIFIERS = {cue: re.compile(_AFTER_CUE % form) for cue, form in (
    ("iban", _GROUPED), ("account", _GROUPED), ("acct", _GROUPED), ("ssn", _SOCIAL), ("tax id", _TAX), ("passport", _PASSPORT))}
_STREET = re.compile(r"[0-9]{1,5}[a-zA-Z]?,? (?:[A-Z][A-Za-z'.-]+ ){1,3}$")
_STREET_REACH = 80

# Cue words; each is looked for in lower case, in capitals and with a capital first letter.
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn", "tax id", "tax ID", "Tax ID")
STREET_CUES = ("street", "avenue", "road", "lane", "boulevard", "drive")
SCHEMES = ("://", "mailto:", "tel:")


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("url", SCHEMES),
                        ("account", ACCOUNT_CUES), ("address", STREET_CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-1][::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind), by start, then by the order of KINDS; spans of one kind never overlap."""
    spans: list[tuple[int, int, str]] = []
    done = dict.fromkeys(KINDS, 0)  # how far each parser has read

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (anchor, length) in _anchors().iter(text):
        at = last + 1 - length
        if anchor == "0":
            if last >= done["card"]:
                if match := _CARD.match(text, last):
                    digits = re.sub("[ -]", "", match[0]) if match.end() - last < 60 else ""
                    keep("card", last, match.end(), 14 <= len(digits) <= 19 and _luhn(digits))
                else:
                    done["card"] = last + 1
            if last >= done["ip"] and not (last and "0" <= text[last - 1] <= "9") and (match := _IP.match(text, last)):
                keep("ip", last, match.end(), all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in match.groups()))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                keep("email", start, match.end())
        elif anchor == "+":
            if at >= done["phone"] and (match := _PHONE.match(text, at)):
                keep("phone", at, match.end(), 10 <= sum("0" <= c <= "9" for c in match[0]) <= 15)
        elif anchor == "url":
            start = at
            while text.startswith("://", at) and start > done["url"] and at - start < 10 and text[start - 1].isalpha():
                start -= 1
            if start >= done["url"] and (match := _URL.match(text, start)):
                keep("url", start, match.end())
        elif anchor == "account":
            if at >= done["account"] and not (at and text[at - 1].isalnum()):
                match = _ACCOUNT.match(text, last + 1)
                if not match or not (match[1].isdigit() or _iban(match[1])):
                    match = _IDENTIFIERS[text[at:last + 1].lower()].match(text, last + 1)
                if match:
                    keep("account", *match.span(1))
        elif not text[last + 1:last + 2].isalnum():
            begin = max(done["address"], at - _STREET_REACH)
            if match := _STREET.search(text[begin:at]):
                if not text[begin + match.start() - 1:begin + match.start()].isdigit():
                    keep("address", begin + match.start(), last + 1)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def span_text(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


_FOUND = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
          "n_url long, n_account long, n_address long")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: counts by kind, all spans as kind:start:end, and a digest of the four basic kinds."""
    names = [part.split()[0] for part in _FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py() or "")
                n = dict.fromkeys(KINDS, 0)
                for *_, kind in spans:
                    n[kind] += 1
                base = span_text([s for s in spans if s[2] in BASE_KINDS])
                rows.append((*(n[k] for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), span_text(spans),
                             *(n[k] for k in KINDS[4:])))
            columns = list(zip(*rows)) or [()] * 9
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
