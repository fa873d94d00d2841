"""Format-preserving pseudonyms for personal data.

A value found in a text is replaced by another of the same format through a keyed Feistel
permutation of all values of that format. Equal values get equal pseudonyms in every document,
different ones stay different, and the holder of the key can reverse the replacement.
"""

from __future__ import annotations

import datetime as dt
import re
import string
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame

from encorec.llm.words import map_texts

ROUNDS = 8
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY

# Each kind of value and what it looks like; the checks that follow a match are in ``Pseudonymiser``.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:(?:api[_-]?key|token|secret|password|passwd|pwd)[\"']?\s*[:=]\s*[\"']?)[A-Za-z0-9_+/-]{8,}",
    "date": r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "network": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\d(-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
PATTERN = re.compile("|".join(f"(?P<{k}>{v})" for k, v in KINDS.items()))


def check_digit(digits: str) -> str:
    """The digit that makes a payment card number of ``digits`` valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Pseudonymiser:
    """Replaces the personal data of texts under one key."""

    def __init__(self, key: bytes, reverse: bool = False):
        self.key, self.reverse = key, reverse
        self.of_value = lru_cache(100_000)(self.replace)

    def permute(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of range(size): Feistel rounds on two halves, again while outside the range."""
        a = isqrt(size - 1) + 1
        b = -(-size // a)

        def mask(i: int, half: int) -> int:
            said = f"{kind}:{size}:{i}:{half}".encode()
            return int.from_bytes(blake2b(said, key=self.key, digest_size=32).digest())

        while True:
            left, right = divmod(value, b)
            for i in reversed(range(ROUNDS)) if self.reverse else range(ROUNDS):
                sign = -1 if self.reverse else 1
                if i % 2:
                    right = (right + sign * mask(i, left)) % b
                else:
                    left = (left + sign * mask(i, right)) % a
            value = left * b + right
            if value < size:
                return value

    @staticmethod
    def hexadecimal(text: str, kind: str) -> str:
        """The letters that stand for digits in ``text``: capital or small ones, or none if it isn't hexadecimal."""
        if kind == "network":
            return "ABCDEF" if re.search("[A-F]", text) and not re.search("[a-f]", text) else "abcdef"
        if kind == "secret" and len(text) >= 16:
            for letters in ("abcdef", "ABCDEF"):
                if re.fullmatch(rf"(?=.*\d)(?=.*[{letters}])[0-9{letters}]+", text):
                    return letters
        return ""

    def characters(self, text: str, kind: str) -> str:
        """Permute the digits and letters of ``text`` among all texts of the same pattern; signs stay."""
        letters = self.hexadecimal(text, kind)
        if letters:
            sets = [string.digits + letters if c.isalnum() else "" for c in text]
            text = text if kind == "secret" else text.upper() if letters == "ABCDEF" else text.lower()
        else:
            sets = [next((s for s in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in s), "") for c in text]
        value, size = 0, 1
        for c, s in zip(text, sets):
            if s:
                value, size = value * len(s) + s.index(c), size * len(s)
        while size > 1:
            value, out = self.permute(value, size, kind), []
            rest = value
            for c, s in zip(reversed(text), reversed(sets)):
                if s:
                    rest, at = divmod(rest, len(s))
                    c = s[at]
                out.append(c)
            # Go on until the pseudonym reads as the same kind of text, so that it can be reversed.
            if self.hexadecimal(new := "".join(reversed(out)), kind) == letters:
                return new
        return text

    def replace(self, kind: str, text: str) -> str:
        """The pseudonym of a matched value, or the text itself if it is not valid for its kind."""
        if kind == "email":
            name, _, host = text.partition("@")
            return f"{self.characters(name, kind)}@{host}"
        if kind == "secret":
            at = re.search(r"[A-Za-z0-9_+/-]+$", text).start()
            return text[:at] + self.characters(text[at:], kind)
        if kind == "date":
            form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
            month_first = text[2] == "/" and int(text[3:5]) > 12
            if month_first:
                form = "%m/%d/%Y"
            try:
                day = dt.datetime.strptime(text, form).toordinal() - _FIRST_DAY
            except ValueError:
                return text
            if not 0 <= day < _DAYS:
                return text
            while True:
                day = self.permute(day, _DAYS, kind)
                new = dt.date.fromordinal(_FIRST_DAY + day)
                # A date that only reads with the month first stays one.
                if not month_first or new.day > 12:
                    return new.strftime(form)
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return text
            value = self.permute(int.from_bytes(bytes(parts)), 1 << 32, kind)
            return ".".join(map(str, value.to_bytes(4)))
        if kind == "phone":
            at = re.match(r"\+\d{1,3}?(?=[ .(-])|\+\d|", text).end()
            return text[:at] + self.characters(text[at:], kind)
        if kind == "card":
            digits = re.sub(r"\D", "", text)
            # a valid check digit stays valid, and a wrong one stays wrong by as much
            off = int(digits[-1]) - int(check_digit(digits[:-1]))
            body = self.characters(digits[:-1], kind)
            new = iter(f"{body}{(int(check_digit(body)) + off) % 10}")
            return re.sub(r"\d", lambda m: next(new), text)
        return self.characters(text, kind)

    def text(self, text: str) -> tuple[str, int]:
        """The text with its personal data replaced, and the number of replaced values."""
        count = 0

        def one(m: re.Match) -> str:
            nonlocal count
            new = self.of_value(m.lastgroup, m[0])
            count += new != m[0]
            return new

        return PATTERN.sub(one, text), count


def pseudonymise(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Per document: doc_id, the text with personal data replaced, and ``replaced``, how many values were.

    E-mail names, secrets after their label, valid dates from 1900 to 2099 (also with the month first,
    if the day is above 12), IP addresses, phone numbers, long card-like numbers (a valid check digit stays valid) and 3-2-4 identity numbers
    are replaced. A null text reads as empty; other columns are ignored. With ``reverse`` and the
    same key the original texts come back.
    """
    def make() -> Callable[[list[str]], list]:
        worker = Pseudonymiser(key, reverse)

        def score(texts: list[str]) -> list:
            new = [worker.text(t) if any(map(t.__contains__, "0123456789@=:")) else (t, 0) for t in texts]
            return [[t for t, _ in new], np.array([n for _, n in new], np.int32)]

        return score

    source = docs.select("doc_id", "text")
    return map_texts(source, ["doc_id"], "pseudonymised string, replaced int", make).withColumnRenamed("pseudonymised", "text")
