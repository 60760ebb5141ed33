"""Personal data found by anchors.

One Aho-Corasick pass finds the few places where personal data can be: at-signs, digits, plus signs, URL schemes and
cues of accounts and keys. Around each anchor a small parser expands to the full span and checks it, so text without
anchors costs no more than that pass.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.llm.text import map_columns

#: The kinds always searched for, in the order in which spans are listed, and those found by further cues.
BASE_KINDS, MORE_KINDS = ("email", "ip", "card", "phone"), ("account", "login", "secret")

#: Words before an account number or a secret, and how such a value begins right after them.
ACCOUNT_CUES = ("iban", "account number", "account no", "account:")
SECRET_CUES = ("password=", "password:", "passwd=", "secret=", "token=", "api_key", "apikey", "api-key")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]){11,30}")
_NUMBER = re.compile(r"[0-9]([ -]?[0-9]){5,17}")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(:[^\s/@]*)?@[A-Za-z0-9.-]+(:[0-9]+)?")
_SECRET = re.compile(r"[\"' :=]{0,4}([A-Za-z0-9_/+.-]{12,})")
_KEY_ID = re.compile(r"(AKIA|ASIA)[A-Z0-9]{12,20}(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login"), ("AKIA", "key"), ("ASIA", "key")):
        found.add_word(word, (kind, len(word)))
    for cues, kind in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban(account: str) -> bool:
    """Whether an international account number has its right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start. Spans of one kind never overlap."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in (*BASE_KINDS, *MORE_KINDS)}
    free = dict.fromkeys(spans, 0)  # where the next span of a kind may start

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans[kind].append((start, end))

    for end, (anchor, size) in _anchors().iter(text):
        at = end - size + 1
        if anchor == "digit":
            if at and text[at - 1] in "0123456789":
                continue  # matches take whole runs of digits, so the first digit has decided for the others
            if at >= free["ip"] and (m := _IP.match(text, at)):
                take("ip", *m.span(), all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", *m.span(), 13 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "phone":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", *m.span(), 9 <= sum(c in "0123456789" for c in m[0]) <= 15)
        elif anchor == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "login":
            if at >= free["login"] and (m := _LOGIN.match(text, end + 1)):
                take("login", *m.span())
        elif anchor == "account":
            start = end + 1
            while start < len(text) and start < end + 4 and text[start] in " :#":
                start += 1
            if start >= free["account"]:
                if (m := _IBAN.match(text, start)) and (whole := _valid_iban(m[0])):
                    take("account", start, start + whole)
                elif m := _NUMBER.match(text, start):
                    take("account", *m.span())
        elif anchor == "key":
            if at >= free["secret"] and (m := _KEY_ID.match(text, at)):
                take("secret", *m.span())
        elif at >= free["secret"] and (m := _SECRET.match(text, end + 1)) and any(c in "0123456789" for c in m[1]):
            take("secret", *m.span(1))
    return [(kind, *span) for kind, found in spans.items() for span in found]


def _valid_iban(found: str) -> int:
    """Length of the longest start of found that is a valid account number; words may follow it. 0 if none is."""
    for end in range(len(found), 14, -1):
        if found[end - 1] != " " and iban(found[:end].replace(" ", "")):
            return end
    return 0


def mask(text: str | None) -> str | None:
    """text with each found span replaced by its kind, such as <EMAIL>; of overlapping spans, by the first one's."""
    if text is None:
        return None
    parts, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_spans(text)):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, -end) if start < done or parts else -end
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, the number of spans of each base kind, base_sha256 over those spans, and all spans
    as kind:start:end joined by commas. A null text has none."""
    kinds = [f"n_{kind}" for kind in BASE_KINDS]

    def compute(ids: list, texts: list) -> dict[str, list]:
        found = [find_spans(text or "") for text in texts]
        listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        base = [[span for span in spans if span[0] in BASE_KINDS] for spans in found]
        counts = {f"n_{kind}": [sum(span[0] == kind for span in spans) for spans in base] for kind in BASE_KINDS}
        return {"doc_id": ids, **counts, "base_sha256": [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base], "spans": [listed(spans) for spans in found]}

    return map_columns(docs.select("doc_id", "text"), f"doc_id long, {', '.join(f'{kind} long' for kind in kinds)}, base_sha256 string, spans string", compute)


def masked(docs: DataFrame) -> DataFrame:
    """docs with all personal data in text replaced by its kind; other columns and null texts stay as they are.

    n_chars, if there, becomes the length of the new text.
    """
    hide = F.pandas_udf(lambda texts: texts.map(mask, na_action="ignore"), "string")
    out = docs.withColumn("text", hide("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
