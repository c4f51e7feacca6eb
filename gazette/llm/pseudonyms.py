"""Pseudonyms for personal data that keep its format and its links.

Numbers and dates that pass the checks of their kind are permuted by a keyed
Feistel network within their own format: a card number becomes another valid
card number, a date another date. Equal values get equal pseudonyms in all
documents, different ones never do, and only the key leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.storage import bound_batches

ROUNDS = 8
CHUNK = 64  # characters permuted at once; half of them hold fewer bits than the round function gives


class Feistel:
    """Keyed permutations of numbers and of characters."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def permute(self, value: int, size: int, kind: str) -> int:
        """Another number below ``size``, one to one."""
        left_size = int(size**0.5) + 1
        right_size = -(-size // left_size)
        while True:  # walk on until the number is in range again
            left, right = divmod(value, right_size)
            for i in range(ROUNDS):
                if i % 2:
                    right = (right + self._random(kind, size, i, left)) % right_size
                else:
                    left = (left + self._random(kind, size, i, right)) % left_size
            value = left * right_size + right
            if value < size:
                return value

    def _random(self, kind: str, size: int, i: int, half: int) -> int:
        data = f"{kind}|{size}|{i}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "little")

    def letters(self, text: str, kind: str, fixed: int = 0) -> str:
        """Permute ASCII digits and letters after the first ``fixed`` of them; each keeps its class and case."""
        places = [(i, start, size) for i, c in enumerate(text) for start, size in _CLASSES if start <= c < chr(ord(start) + size)]
        places = places[fixed:]
        out, before = list(text), ""
        for at in range(0, len(places), CHUNK):
            chunk = places[at : at + CHUNK]
            value, total = 0, 1
            for i, start, size in chunk:
                value, total = value * size + ord(text[i]) - ord(start), total * size
            shape = "".join(start for _, start, _ in chunk)
            value = self.permute(value, total, f"{kind}|{shape}{before}")
            for i, start, size in reversed(chunk):
                value, rest = divmod(value, size)
                out[i] = chr(ord(start) + rest)
            # Each chunk depends on those before it.
            before = "|" + hashlib.blake2b((before + "".join(out[i] for i, _, _ in chunk)).encode()).hexdigest()
        return "".join(out)


_CLASSES = [("0", 10), ("A", 26), ("a", 26)]


def luhn_digit(digits: str) -> str:
    """Check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _card(value: str, net: Feistel) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    new = net.letters(digits[:-1], "card", fixed=1)
    new = iter(new + luhn_digit(new))
    return re.sub(r"\d", lambda _: next(new), value)


def _ends(value: str) -> list[int]:
    """Where a card or account number can end, longest first: others can follow it after a space or hyphen."""
    return [len(value), *(m.start() for m in reversed([*re.finditer("[ -]", value)]) if m.start() >= 13)]


def _account(value: str, net: Feistel) -> str | None:
    """An international bank account number of the same country, with the check digits that belong to it."""
    country, check, rest = value[:2], value[2:4], value[4:]
    remainder = lambda rest, check: int("".join(str(int(c, 36)) for c in rest.replace(" ", "") + country + check)) % 97
    if not 15 <= len(value.replace(" ", "")) <= 34 or remainder(rest, check) != 1:
        return None
    rest = net.letters(rest, "account|" + country)
    return f"{country}{98 - remainder(rest, '00'):02}{rest}"


def _address(value: str, net: Feistel) -> str | None:
    parts = value.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    number = int.from_bytes(bytes(map(int, parts)), "big")
    return ".".join(map(str, net.permute(number, 1 << 32, "address").to_bytes(4, "big")))


def _long_address(value: str, net: Feistel) -> str | None:
    try:
        number = int(ipaddress.IPv6Address(value))
    except ValueError:
        return None
    if len(re.findall("[^:]+", value)) < 3:  # also a way to write names in program code
        return None
    return str(ipaddress.IPv6Address(net.permute(number, 1 << 128, "address")))


def _phone(value: str, net: Feistel) -> str | None:
    if not 10 <= len(re.sub(r"\D", "", value)) <= 15:
        return None
    country = len(re.match(r"\+?(\d*)", value)[1]) if value[0] == "+" else 0
    return net.letters(value, "phone", fixed=country)


def _national_phone(value: str, net: Feistel) -> str:
    """The first digits tell that it is a number of its country, so they stay."""
    return net.letters(value, "phone", fixed=2)


def _social(value: str, net: Feistel) -> str | None:
    area, group, serial = value.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    number = (int(area) - 1) * 99 * 9999 + (int(group) - 1) * 9999 + int(serial) - 1
    while True:  # area 666 is never given out
        number = net.permute(number, 899 * 99 * 9999, "social")
        rest, serial = divmod(number, 9999)
        area, group = divmod(rest, 99)
        if area != 665:
            return f"{area + 1:03}-{group + 1:02}-{serial + 1:04}"


FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)


def _date(order: str) -> Callable[[str, Feistel], str | None]:
    def date(value: str, net: Feistel) -> str | None:
        parts = dict(zip(order, re.findall(r"\d+", value)))
        try:
            day = datetime.date(*(int(parts[p]) for p in "ymd"))
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        number = net.permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
        day = FIRST_DAY + datetime.timedelta(number)
        width = min(len(parts["m"]), len(parts["d"]))  # 5/3/1999 has no leading zeros
        new = iter(f"{day.year:04}" if p == "y" else f"{day.month if p == 'm' else day.day:0{width}}" for p in order)
        return re.sub(r"\d+", lambda _: next(new), value)

    return date


def _slashed_date(value: str, net: Feistel) -> str | None:
    """Month first where that is a date, else day first.

    A date that can only be read day first becomes another such date, so both kinds stay apart.
    """
    new = _date("mdy")(value, net)
    if new is None:
        new = _date("dmy")(value, net)
        while new is not None and int(new.split("/")[0]) <= 12:
            new = _date("dmy")(new, net)
    return new


def _email(value: str, net: Feistel) -> str | None:
    name, domain = value.split("@")
    return f"{net.letters(name, 'email|' + domain.lower())}@{domain}"


def _secret(value: str, net: Feistel) -> str | None:
    """Words of a sentence after a colon are no secret; one has a digit or a symbol between its letters."""
    name, secret = re.fullmatch(r"(AKIA|.*?[=:]\s*[\"']?)(.*)", value).groups()
    if ":" in name and not re.search(r"\d|\w[@#$%^&*!+=_]+\w", secret):
        return None
    return name + net.letters(secret, "secret")


# Kinds of personal data in order of precedence: name, pattern, and the function that checks and replaces a match.
KINDS: list[tuple[str, str, Callable[[str, Feistel], str | None]]] = [
    ("secret", r"\bAKIA[0-9A-Z]{16}\b", _secret),
    ("secret", r"(?i:password|passwd|passwort|secret|api_key|token) {0,2}[=:] {0,2}[\"']?[^\s\"'<>]{6,}", _secret),
    ("email", r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b", _email),
    ("account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    ("date", r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d-])", _date("ymd")),
    ("date", r"(?<![\d.])\d{1,2}\.\d{1,2}\.\d{4}(?![\d])", _date("dmy")),
    ("date", r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/])", _slashed_date),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    ("address", r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", _long_address),
    ("card", r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d])", _card),
    # In the groups that cards are printed in, also right after other numbers.
    ("card", r"(?<!\d)(?=(\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{4}[ -]\d{6}[ -]\d{5}(?!\d)|\d{13,19}(?!\d)))", _card),
    ("phone", r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)", _phone),
    ("phone", r"(?<![\d(+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)", _phone),
    ("phone", r"(?<![\w+./-])[2-9]\d{2}[2-9]\d{6}(?![\w/-])", _phone),
    # France, Germany and Spain.
    ("phone", r"(?<![\w+/-])0[1-9](?:\d{8}|(?:[ .-]\d{2}){4})(?![\w/-])", _national_phone),
    ("phone", r"(?<![\w+/-])0[1-9]\d{1,3}[ /-]\d{5,8}(?![\w/-])", _national_phone),
    ("phone", r"(?<![\w+/-])(?:[67]\d{2} \d{2}|9\d \d{3}) \d{2} \d{2}(?![\w/-])", _national_phone),
]
_PATTERNS = [(kind, re.compile(pattern), replace) for kind, pattern, replace in KINDS]


def find_personal_data(text: str, net: Feistel) -> list[tuple[int, int, str, str]]:
    """Spans (start, length, kind, pseudonym) in order, none overlapping."""
    found: list[tuple[int, int, str, str]] = []
    taken: set[int] = set()
    has_digit = _DIGIT.search(text)
    for kind, pattern, replace in _PATTERNS:
        if kind == "email" and "@" not in text or kind not in ("email", "secret") and not has_digit:
            continue
        for m in pattern.finditer(text):
            start, value = m.start(m.lastindex or 0), m[m.lastindex or 0]
            for length in _ends(value) if kind in ("card", "account") else [len(value)]:
                place = range(start, start + length)
                if taken and not taken.isdisjoint(place):
                    continue
                new = replace(value[:length], net)
                if new is not None:
                    taken.update(place)
                    found.append((start, length, kind, new))
                    break
    return sorted(found)


_DIGIT = re.compile(r"\d")


def replace_spans(text: str, spans: list[tuple[int, int, str, str]]) -> str:
    """The text with every span replaced by its pseudonym."""
    parts, at = [], 0
    for start, length, _, new in spans:
        parts += [text[at:start], new]
        at = start + length
    return "".join([*parts, text[at:]])


SPANS = "array<struct<start:int,length:int,kind:string,replacement:string>>"


def pseudonymize(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace personal numbers, dates and addresses in every whole text.

    Returns the columns of ``docs`` with the new text, and ``replaced``: for
    each value its place in the old text, in characters, its kind and its
    pseudonym. An input column of that name is replaced. A match that fails
    the check of its kind (a wrong check digit, an impossible date) stays. Null
    texts stay null and empty ones empty, with an empty list.
    """
    secret = docs.sparkSession.sparkContext.broadcast(key)

    @F.pandas_udf(f"text string, replaced {SPANS}")
    def replace(texts: pd.Series) -> pd.DataFrame:
        net = Feistel(secret.value)
        spans = [find_personal_data(t, net) if t else [] for t in texts]
        new = [replace_spans(t, s) if s else t for t, s in zip(texts, spans)]
        rows = [[dict(zip(("start", "length", "kind", "replacement"), x)) for x in s] for s in spans]
        return pd.DataFrame({"text": new, "replaced": rows})

    # Texts are searched once, also where a later filter asks for the result.
    replace = replace.asNondeterministic()
    names = [c for c in docs.columns if c.lower() != "replaced"]
    found = bound_batches(docs).select(*(F.col(f"`{c}`") for c in names), replace(F.col(f"`{text_column}`")).alias("_found"))
    return found.select(
        *(F.col("_found.text").alias(c) if c == text_column else F.col(f"`{c}`") for c in names), "_found.replaced"
    )
