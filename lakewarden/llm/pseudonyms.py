"""Replace PII in text with format-preserving pseudonyms.

Each value is validated (by checksum, range or calendar) and then mapped to another valid value of
the same format by a keyed permutation. Equal values get the same pseudonym in every document,
without a lookup table or a shuffle. Text length is preserved, and the mapping is reversible with
the key. Names and street addresses have no format to validate and are not detected.
"""

from __future__ import annotations

import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterable
from datetime import date
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from lakewarden.llm import dates
from lakewarden.llm.batches import with_small_arrow_batches
from lakewarden.llm.feistel import Permutation

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Match only standalone numbers, not parts of an identifier, a decimal or a longer dotted number.
# Adjacent non-ASCII letters are allowed, since many scripts put no spaces around numbers.
_BOUNDARY_TEMPLATE = r"(?<![A-Za-z0-9])(?<![0-9]\.)(?:{})(?![A-Za-z0-9]|\.[0-9])"

# Country codes by IBAN length, per ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# For an IBAN in groups of four, only the country-specific length separates it from the next word.
_GROUPED_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    + (rf" [A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# If several patterns match at the same position, the first with a valid value takes precedence.
_PII_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]{1,63}\.){1,16}[^\W\d_]{2,24}",
    "secret": (
        r"(?i:token|secret|key|password)[\"']? ?[=:] ?[\"']?(?P<assigned>[A-Za-z0-9_+/-]{16,})"
        r"|\"(?P<quoted>[0-9a-f]{32,}|[0-9A-F]{32,})\""
    ),
    "iban": _BOUNDARY_TEMPLATE.format(
        rf"(?=[A-Z]{{2}}[0-9]{{2}} )(?:{_GROUPED_IBAN_PATTERN})|"
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: [0-9]{4}){0,5}(?: [0-9]{1,3})?)"
    ),
    "card": _BOUNDARY_TEMPLATE.format(
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
    ),
    "ssn": _BOUNDARY_TEMPLATE.format(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "phone": _BOUNDARY_TEMPLATE.format(
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ -]?[0-9]){7,14}"
        rf"(?![-/][0-9]|:[0-9A-Fa-f]{{2}}:| {dates.MONTH_NAME} [0-9]{{4}})"
    ),
    "ipv4": _BOUNDARY_TEMPLATE.format(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "ipv6": _BOUNDARY_TEMPLATE.format(
        r"(?i:(?:[23][0-9a-f]|f[cde])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7}(?:::)?)"
    ),
    "mac": _BOUNDARY_TEMPLATE.format(
        r"(?i:(?<!\b[0-9a-f]{2}:)[0-9a-f]{2}(?::[0-9a-f]{2}){5}(?!:[0-9a-f]))"
    ),
    "date": _BOUNDARY_TEMPLATE.format(dates.ANY_DATE)
    + rf"|(?<![A-Za-z0-9]){dates.ISO_DATE}(?=T[0-9]{{2}})",
}
PII_TYPES = tuple(_PII_PATTERNS)

# In North America, neither the area code nor the exchange starts with 0 or 1.
_NANP_NUMBER_PATTERN = re.compile(r"(?:[2-9][0-9]{2}){2}[0-9]{4}")

_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Matches an IPv6 group, excluding its leading zeros.
_SIGNIFICANT_HEX_PATTERN = r"[^0:][^:]*"


class Pseudonymizer:
    """Pseudonymize individual strings. Each PII handler returns a pseudonym, or None if invalid."""

    def __init__(
        self, key: bytes, kinds: Iterable[str] = PII_TYPES, restore: bool = False
    ) -> None:
        kinds = set(kinds)
        if not key or not kinds or not kinds <= set(PII_TYPES):
            raise ValueError(f"need a key and one or more kinds out of {PII_TYPES}")
        self._permute = Permutation(key, -1 if restore else 1)
        self._formats = {
            kind: re.compile(_PII_PATTERNS[kind]) for kind in PII_TYPES if kind in kinds
        }
        self._any = re.compile(
            "|".join(pattern.pattern for pattern in self._formats.values())
        )
        self._alphabets: dict[str, str] = {}

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """Return the pseudonymized text and its spans (`kind`, `start`, `end`) in code points."""
        parts, spans, last_end, position = [], [], 0, 0
        while candidate := self._any.search(text, position):
            position = candidate.start() + 1
            for kind, pattern in self._formats.items():
                match = pattern.match(text, candidate.start())
                group = match and (match.lastgroup or 0)
                if match and (pseudonym := getattr(self, f"_{kind}")(match[group])):
                    start, end = match.span(group)
                    parts += [text[last_end:start], pseudonym]
                    spans.append({"kind": kind, "start": start, "end": end})
                    last_end = position = end
                    break
        return "".join([*parts, text[last_end:]]), spans

    def _card(self, value: str) -> str | None:
        """Pseudonymize a card number, keeping the industry digit and recomputing the Luhn digit."""
        digits = _extract_digits(value)
        if _luhn_check_digit(digits[:-1]) != digits[-1]:
            return None
        payload = digits[0] + self._characters(digits[1:-1], f"card{digits[0]}")
        return _replace_digits(value, payload + _luhn_check_digit(payload))

    def _iban(self, value: str) -> str | None:
        """Pseudonymize an IBAN, keeping the country code and recomputing the check digits."""
        compact = value.replace(" ", "")
        country, account = compact[:2], compact[4:]
        if len(account) < 11 or _iban_check_digits(country, account) != compact[2:4]:
            return None
        account = self._characters(account, f"iban{country}")
        replacements = iter(country + _iban_check_digits(country, account) + account)
        return re.sub(r"\S", lambda _: next(replacements), value)

    def _ssn(self, value: str) -> str | None:
        numbers = [int(part) for part in value.split("-")]
        valid_ranges = [
            [area for area in range(1, 900) if area != 666],
            range(1, 100),
            range(1, 10_000),
        ]
        if not all(number in allowed for number, allowed in zip(numbers, valid_ranges)):
            return None
        return "{:03}-{:02}-{:04}".format(
            *self._permute.choices(numbers, valid_ranges, "ssn")
        )

    def _phone(self, value: str) -> str | None:
        """Pseudonymize a phone number, keeping the start of the country code.

        North American numbers map consistently with or without the country code. Ten digits that
        are not a valid NANP number are only replaced if written with a plus sign or parentheses.
        """
        digits = _extract_digits(value)
        is_international = value[0] == "+" and digits[0] != "1"
        prefix_len = (
            2 if is_international else max(len(digits) - 10, int(value[0] == "+"))
        )
        suffix = digits[prefix_len:]
        alphabets = [string.digits] * (len(digits) - prefix_len)
        if not _is_valid_nanp_number(suffix) and "+" not in value and "(" not in value:
            return None
        permuted = self._permute.choices(
            suffix,
            alphabets,
            "phone",
            lambda candidate: _is_valid_nanp_number(candidate)
            == _is_valid_nanp_number(suffix),
        )
        return _replace_digits(value, digits[:prefix_len] + "".join(permuted))

    def _ipv4(self, value: str) -> str | None:
        """Pseudonymize an IPv4 address, keeping the number of digits in each octet."""
        parts = value.split(".")
        octets = [int(part) for part in parts]
        valid_ranges = [_OCTET_RANGES_BY_LENGTH[len(part)] for part in parts]
        if not all(octet in allowed for octet, allowed in zip(octets, valid_ranges)):
            return None
        return ".".join(map(str, self._permute.choices(octets, valid_ranges, "ipv4")))

    def _ipv6(self, value: str) -> str | None:
        """Pseudonymize a global or local IPv6 address, keeping the first group and leading zeros.

        Only the remaining digits are permuted, so expanded and compressed forms map consistently.
        """
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return None
        prefix, suffix = value[:4], value[4:]
        groups = re.findall(_SIGNIFICANT_HEX_PATTERN, suffix)
        if not groups or not _extract_digits(value):
            return None
        alphabets = [
            _get_hex_alphabet(char).lstrip("" if i else "0")
            for group in groups
            for i, char in enumerate(group)
        ]
        replacements = iter(self._permute.choices("".join(groups), alphabets, "ipv6"))
        return prefix + re.sub(
            _SIGNIFICANT_HEX_PATTERN,
            lambda match: "".join(islice(replacements, len(match[0]))),
            suffix,
        )

    def _mac(self, value: str) -> str | None:
        return self._hexadecimal(value, "mac") if _extract_digits(value) else None

    def _date(self, value: str) -> str | None:
        """Pseudonymize a date from 1900 to 2099 by cycle-walking to one that fits the same format.

        Formats that can represent any date, such as 1984-07-04 and 04.07.1984, therefore map
        consistently with each other. A date like 4 July 1984 maps to another day below 10 in June
        or July, and one like 25/12/1990 to another day above 12, so these are only consistent
        within their own format.
        """
        parsed_date = dates.read(value)
        date_format = dates.infer_date_format(value)
        if parsed_date is None or parsed_date.toordinal() not in _DATE_ORDINALS:
            return None

        def format_date(candidate: list[int]) -> str:
            return dates.write(date.fromordinal(candidate[0]), like=value)

        def has_same_format(candidate: list[int]) -> bool:
            return dates.infer_date_format(format_date(candidate)) == date_format

        return format_date(
            self._permute.choices(
                [parsed_date.toordinal()], [_DATE_ORDINALS], "date", has_same_format
            )
        )

    def _email(self, value: str) -> str:
        """Pseudonymize an email address, keeping the TLD and mapping each domain consistently."""
        user, host = value.split("@")
        domain, tld = host.rsplit(".", 1)
        user = self._characters(user, "user")
        domain = self._characters(domain, "domain")
        return f"{user}@{domain}.{tld}"

    def _secret(self, value: str) -> str | None:
        """Pseudonymize a secret, keeping hex values hex. A digit is required to rule out long words."""
        return (
            self._permute.in_blocks(value, "", self._secret_block)
            if _extract_digits(value)
            else None
        )

    def _secret_block(self, block: str, tweak: str) -> str:
        if _is_hex(block):
            return self._hexadecimal(block, f"hex{tweak}")
        alphabets = [self._alphabet(char) for char in block]
        tweak = f"secret{tweak}"
        return "".join(
            self._permute.choices(
                block, alphabets, tweak, lambda candidate: not _is_hex(candidate)
            )
        )

    def _hexadecimal(self, value: str, tweak: str) -> str:
        return "".join(
            self._permute.choices(
                value, [_get_hex_alphabet(char) for char in value], tweak
            )
        )

    def _characters(self, value: str, tweak: str) -> str:
        def permute_block(block: str, chained_tweak: str) -> str:
            return "".join(
                self._permute.choices(
                    block, list(map(self._alphabet, block)), chained_tweak
                )
            )

        return self._permute.in_blocks(value, tweak, permute_block)

    def _alphabet(self, char: str) -> str:
        """Return the characters in the same Unicode category and 128-code-point page as `char`.

        A non-alphanumeric character maps only to itself.
        """
        if char not in self._alphabets:
            page = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
            category = unicodedata.category(char)
            same_category = (
                other for other in page if unicodedata.category(other) == category
            )
            self._alphabets[char] = "".join(same_category) if char.isalnum() else char
        return self._alphabets[char]


def pseudonymize_column(
    text_col: str, key: bytes, kinds: Iterable[str] = PII_TYPES, restore: bool = False
) -> Column:
    """Return a struct column with the pseudonymized `text` and the `spans` of its pseudonyms.

    Supported kinds are payment cards, IBANs, US social security numbers, phone numbers, IPv4, IPv6
    and MAC addresses, dates (numeric or with English month names), email addresses and secrets.
    Values that fail validation are left unchanged. Null text stays null and has no spans. Texts
    and secrets of any length are processed in full. Set `restore` to recover the original values
    with the same key.
    """
    pseudonymizer = Pseudonymizer(key, kinds, restore)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @arrow_udf(
        "struct<text string, spans array<struct<kind string, start int, end int>>>"
    )
    def rewrite(texts: pa.Array) -> pa.Array:
        # Every supported format contains a digit or an "@", so skip texts that have neither.
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        rewritten_texts, spans = [], [[]] * len(texts)
        for row in pc.indices_nonzero(candidate_mask).to_pylist():
            new_text, spans[row] = pseudonymizer.rewrite(texts[row].as_py())
            rewritten_texts.append(new_text)
        texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array(rewritten_texts, texts.type)
        )
        fields = [texts, pa.array(spans, pa.list_(span_type))]
        return pa.StructArray.from_arrays(fields, ["text", "spans"])

    return rewrite(col(text_col).cast("string"))


def pseudonymize(
    docs_df: DataFrame,
    key: bytes,
    kinds: Iterable[str] = PII_TYPES,
    text_col: str = "text",
) -> DataFrame:
    """Pseudonymize `text_col` in every row, preserving duplicate rows and all other columns.

    Empty input produces an empty result.
    """
    return with_small_arrow_batches(docs_df).withColumn(
        text_col, pseudonymize_column(text_col, key, kinds)["text"]
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in `value` with `digits`, leaving all other characters in place."""
    replacements = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(replacements), value)


def _is_valid_nanp_number(digits: Iterable[str]) -> bool:
    return bool(_NANP_NUMBER_PATTERN.fullmatch("".join(digits)))


def _is_hex(chars: Iterable[str]) -> bool:
    return all(char in string.hexdigits for char in chars)


def _get_hex_alphabet(char: str) -> str:
    """Return the hex character class containing `char` (0-9, a-f or A-F), or `char` if not hex."""
    return next(
        (
            alphabet
            for alphabet in (string.digits, "abcdef", "ABCDEF")
            if char in alphabet
        ),
        char,
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in account + country) + "00")
    return f"{98 - number % 97:02}"
