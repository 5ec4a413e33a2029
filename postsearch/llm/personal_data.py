"""Find personal data: patterns propose spans, checksums confirm them and nearby
words raise or lower their score."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of digits starts a match only at its first digit: a later start in the same
#: run would fail in the same place. For an e-mail this is the part from the @ on.
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "ssn": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
#: Characters before the @ of an e-mail.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
#: Only texts with this character can match.
NEEDED = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
#: Kinds that are always reported; the others only from THRESHOLD on.
ALWAYS = ("email", "ip", "card", "phone")
#: Score of a confirmed span without context.
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
THRESHOLD, BONUS, NEARBY = 0.6, 0.3, 40
#: Words that support a kind, and words that speak against any personal data.
CONTEXT = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server"},
    "card": {"card", "visa", "mastercard", "credit", "payment"},
    "phone": {"phone", "call", "tel", "mobile", "fax"},
    "iban": {"iban", "account", "bank", "transfer"},
    "ssn": {"ssn", "social", "security", "insurance"},
}
AGAINST = {"example", "sample", "version", "isbn", "test"}
DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an IBAN leaves 1 when divided by 97, letters read as 10 to 35."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(char, 36)) for char in moved)) % 97 == 1


def confirmed(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "iban":
        return mod_97(found.replace(" ", ""))
    digits = "".join(DIGIT.findall(found))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def score(kind: str, text: str, start: int, end: int) -> float:
    """Score of a confirmed span, by the words up to NEARBY characters around it."""
    nearby = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]
    words = set(re.findall("[a-z]+", nearby.lower()))
    value = SCORE[kind] + BONUS * bool(words & CONTEXT[kind]) - BONUS * bool(words & AGAINST)
    return round(min(1.0, max(0.0, value)), 2)


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from the @: the domain to its right, then the characters to
    its left as far as the last match or @. So each character is read once or twice."""
    end = 0
    for match in PATTERNS["email"].finditer(text):
        at = match.start()
        least = max(end, text.rfind("@", end, at) + 1)
        start = least + len(text[least:at].rstrip(MAILBOX))
        if start < at:
            end = match.end()
            yield start, end


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in the order of PATTERNS, then of start. Positions are
    code points, the end is exclusive; matches of one kind do not overlap."""
    spans = []
    has_digit = DIGIT.search(text) is not None
    for kind, pattern in PATTERNS.items():
        if NEEDED.get(kind, "") not in text or kind != "email" and not has_digit:
            continue
        found = mail_spans(text) if kind == "email" else (match.span() for match in pattern.finditer(text))
        for start, end in found:
            if confirmed(kind, text[start:end]):
                value = score(kind, text, start, end)
                if kind in ALWAYS or value >= THRESHOLD:
                    spans.append((kind, start, end, value))
    return spans


def found_in(text: Column) -> Column:
    """An array of (kind, start, end, score) for every text; empty for null and empty texts.

    Each row is searched whole and by itself, so repeated rows give equal spans.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "score"), span))
                             for span in personal_spans(value.as_py() or "")] for value in batch], kind)

    return find(text)
