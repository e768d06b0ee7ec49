"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone and social security numbers, network addresses, dates,
e-mail addresses and credentials are recognised, checked where their format allows it,
and replaced by another valid value of the same format.  A keyed Feistel permutation
picks the replacement, so equal values stay equal in all documents, different ones stay
different, and only the holder of the key can turn them back.

A number that fails its check (a 16-digit number with a wrong check digit, a date such as
2023-02-30) isn't what it looks like and stays as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import string
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Characters that are replaced as one number.
BLOCK = 64
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

NUMBERS = re.compile(
    r"""(?<![\w.+-])(?:
      (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}
        |\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})
     |(?P<day>\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})
     |(?P<security>\d{3}-\d{2}-\d{4})
     |(?P<address>\d{1,3}(?:\.\d{1,3}){3})
     |(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]?\d{6}[ -]?\d{5})
    )(?!\w|[.-]\d)""",
    re.VERBOSE,
)
ACCOUNT = re.compile(r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b")
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)*(?=\.[^\W\d_]{2,})")
SECRET = re.compile(
    r"""((?:api[_-]?key|secret|token|password|passwd)["']?\s*[:=]\s*["']?)([\w+/-]{16,})""", re.IGNORECASE
)
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    following = iter(digits)
    return "".join(next(following) if c.isdigit() else c for c in shape)


@dataclass(frozen=True)
class Pseudonyms:
    """Replacement values under one secret key."""

    key: bytes

    def permuted(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of the numbers below ``size``, another one for each kind."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:  # walk the cycle until it comes back into the range
            left, right = value >> half, value & mask
            for n in range(ROUNDS):
                data = f"{kind}|{size}|{n}|{right}".encode()
                digest = hashlib.blake2b(data, key=self.key).digest()
                left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
            value = left << half | right
            if value < size:
                return value

    def digits(self, digits: str, kind: str) -> str:
        return str(self.permuted(int(digits), 10 ** len(digits), kind)).zfill(len(digits))

    def characters(self, text: str, kind: str) -> str:
        """Another text with digits, small and capital letters in the same places.

        Long texts are replaced block by block, each in a way that depends on all before it.
        """
        blocks, seen = [], hashlib.blake2b(key=self.key)
        for k in range(0, len(text), BLOCK):
            block = text[k : k + BLOCK]
            blocks.append(self.block(block, f"{kind}|{seen.hexdigest()}" if k else kind))
            seen.update(block.encode())
        return "".join(blocks)

    def block(self, text: str, kind: str) -> str:
        slots = [(i, a) for i, c in enumerate(text) for a in ALPHABETS if c in a]
        value, size = 0, 1
        for i, alphabet in slots:
            value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
        value = self.permuted(value, size, kind)
        found = list(text)
        for i, alphabet in reversed(slots):
            value, k = divmod(value, len(alphabet))
            found[i] = alphabet[k]
        return "".join(found)

    def card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        if not 13 <= len(digits) <= 19 or not passes_luhn(digits):
            return text
        body = digits[0] + self.digits(digits[1:-1], "card")
        return refill(text, body + next(c for c in string.digits if passes_luhn(body + c)))

    def phone(self, text: str) -> str:
        """The country code stays; +1 numbers share pseudonyms with those written without it."""
        digits = re.sub(r"\D", "", text)
        if not 8 <= len(digits) <= 15:
            return text
        country = len(digits) - 10 if len(digits) > 10 else 2 if text[0] == "+" else 0
        return refill(text, digits[:country] + self.digits(digits[country:], "phone"))

    def security(self, text: str) -> str:
        area, group, serial = map(int, text.split("-"))
        if not (0 < area < 900 and area != 666 and group and serial):
            return text
        value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        value, serial = divmod(self.permuted(value, 898 * 99 * 9999, "security"), 9999)
        area, group = divmod(value, 99)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"

    def address(self, text: str) -> str:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, self.permuted(int.from_bytes(parts, "big"), 1 << 32, "address").to_bytes(4, "big")))

    def day(self, text: str) -> str:
        """A day of 1900 to 2099; one that reads either way is taken as day before month."""
        a, b, c = (int(x) for x in re.split(r"[-./]", text))
        year_first = text[4:5] == "-"
        orders = [(a, b, c)] if year_first else [(c, b, a), (c, a, b)]
        for month_first, order in enumerate(orders):
            try:
                day = dt.date(*order)
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                offset = self.permuted((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "day")
                new = FIRST_DAY + dt.timedelta(offset)
                if year_first:
                    return new.isoformat()
                parts = (new.month, new.day) if month_first else (new.day, new.month)
                return f"{parts[0]:02}{text[-5]}{parts[1]:02}{text[-5]}{new.year}"
        return text

    def account(self, text: str) -> str:
        """An international bank account number: country kept, check digits worked out anew."""
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or self.account_remainder(plain) != 1:
            return text
        body = self.characters(plain[4:], "account")
        check = 98 - self.account_remainder(f"{plain[:2]}00{body}")
        following = iter(f"{plain[:2]}{check:02}{body}")
        return "".join(c if c == " " else next(following) for c in text)

    @staticmethod
    def account_remainder(plain: str) -> int:
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    def number(self, match: re.Match) -> str:
        return getattr(self, match.lastgroup)(match[0])

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        replaced = 0

        def counted(new, match: re.Match) -> str:
            nonlocal replaced
            value = new(match)
            replaced += value != match[0]
            return value

        if "@" in text:
            text = EMAIL.sub(lambda m: counted(lambda m: self.characters(m[0].lower(), "email"), m), text)
        text = SECRET.sub(lambda m: counted(lambda m: m[1] + self.characters(m[2], "secret"), m), text)
        if HAS_DIGIT.search(text):
            text = ACCOUNT.sub(lambda m: counted(lambda m: self.account(m[0]), m), text)
            text = NUMBERS.sub(lambda m: counted(self.number, m), text)
        return text, replaced


HAS_DIGIT = re.compile(r"\d")


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of the ``text`` with pseudonyms and ``n_replaced``; NULL stays NULL, with 0."""
    pseudonyms = Pseudonyms(key)

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if x is None else pseudonyms.replace(x) for x in texts]
        return pd.DataFrame(found, columns=["text", "n_replaced"])

    return replaced(text)


def with_pseudonyms(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """Replaces the text column; all other columns and their order stay."""
    names = docs.columns
    return docs.withColumn(column, pseudonymised(F.col(column), key)["text"]).select(*names)
