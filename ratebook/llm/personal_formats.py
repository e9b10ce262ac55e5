"""PII formats: how each is detected, validated, parsed into digits and formatted again.

Parsing maps the valid values of a format one-to-one onto mixed-radix numbers, so any permutation of
those numbers yields another valid value. Check digits are excluded and recomputed.
"""

import string
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.llm.expressions import let


@dataclass(frozen=True)
class PiiFormat(ABC):
    """A `kind` of PII and a Java regex that matches one of its formats.

    The regex defines the value's boundaries. It may look two characters behind and a few ahead.
    """

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Return whether a match passes the checks that a regex cannot express."""
        return F.lit(True)

    def gives_way(self, value: Column) -> Column:
        """Return whether a valid match is low-confidence, so one starting inside it has priority."""
        return F.lit(False)

    def allows(self, digits: Column) -> Column:
        """Return whether `digits` encode a valid value. If not, they are permuted again."""
        return F.lit(True)

    @abstractmethod
    def read(self, value: Column) -> tuple[Column, Column]:
        """Parse a valid value into its digits and their radices."""

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Render `digits` in the same format as `value`."""


class Card(PiiFormat):
    """A payment card number that passes the Luhn check. Preserves the two-digit network prefix."""

    def is_valid(self, value):
        return _luhn_remainder(_extract_digits(value)) == 0

    def gives_way(self, value):
        return ~value.rlike("^(?:2[2-7]|[3-6])")

    def read(self, value):
        return _slice_digits_with_radices(
            _extract_digits(value), 3, _count_digits(value) - 3
        )

    def write(self, value, digits):
        payload = F.concat(F.slice(_extract_digits(value), 1, 2), digits)
        check_digit = (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
        return _replace_digits(value, F.array_append(payload, check_digit))


class Iban(PiiFormat):
    """An IBAN that passes the mod-97 check. Preserves letters, including the country code."""

    def is_valid(self, value):
        check_digits = F.substring(value, 3, 2).cast("int")
        return check_digits.between(2, 98) & (_iban_remainder(value) == 1)

    def read(self, value):
        return _slice_digits_with_radices(
            _extract_digits(value), 3, _count_digits(value) - 2
        )

    def write(self, value, digits):
        def set_check_digits(iban: Column) -> Column:
            return F.overlay(
                iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3
            )

        return let(
            _replace_digits(value, F.concat(F.array(F.lit(0), F.lit(0)), digits)),
            set_check_digits,
        )


@dataclass(frozen=True)
class Phone(PiiFormat):
    """A phone number. Replaces up to the last ten digits, but never the first `prefix_digits`."""

    prefix_digits: int = 0

    def read(self, value):
        return _slice_digits_with_radices(
            _extract_digits(value), -self._changing(value), self._changing(value)
        )

    def write(self, value, digits):
        prefix = F.slice(
            _extract_digits(value), 1, _count_digits(value) - self._changing(value)
        )
        return _replace_digits(value, F.concat(prefix, digits))

    def _changing(self, value: Column) -> Column:
        # The trunk prefix 0 after the country code is optional, so it must not be counted.
        n_digits = _count_digits(value) - value.rlike(r"^\+\d\d[ .-]?\(?0").cast("int")
        return F.least(n_digits - self.prefix_digits, F.lit(10))


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 001-899 (except 666), group 01-99 and serial number 0001-9999."""

    def is_valid(self, value):
        return ~value.rlike(r"^(?:000|666|9)|-00-|-0000$")

    def read(self, value):
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        area_index = area - 1 - (area > 666).cast("int")
        return F.array(area_index, group - 1, serial - 1), F.lit([898, 99, 9999])

    def write(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """An IPv4 address."""

    def is_valid(self, value):
        return F.array_max(self.read(value)[0]) < 256

    def read(self, value):
        return F.split(value, r"\.").cast("array<int>"), F.lit([256] * 4)

    def write(self, value, digits):
        return F.concat_ws(".", digits.cast("array<string>"))


class Ipv6Address(PiiFormat):
    """A public IPv6 address. Preserves the first group. Equivalent notations share a pseudonym."""

    def is_valid(self, value):
        return F.size(self._groups(value)) + value.contains("::").cast("int") <= 8

    def read(self, value):
        halves = F.substring_index(value, "::", 1), F.regexp_extract(value, "::(.*)", 1)
        leading, trailing = map(self._groups, halves)
        zero_groups = F.array_repeat(F.lit(0), 8 - F.size(leading) - F.size(trailing))
        return F.slice(F.concat(leading, zero_groups, trailing), 2, 7), F.lit(
            [1 << 16] * 7
        )

    def write(self, value, digits):
        groups = F.transform(digits, lambda group: F.hex(group))
        uncompressed = F.lower(F.concat_ws(":", F.substring(value, 1, 4), groups))
        return F.regexp_replace(uncompressed, "^(.*?)(?::0){2,}(?::|$)", "$1::")

    def _groups(self, text: Column) -> Column:
        groups = F.regexp_extract_all(text, F.lit("[^:]+"), 0)
        return F.transform(groups, lambda group: F.conv(group, 16, 10).cast("int"))


@dataclass(frozen=True)
class Date(PiiFormat):
    """A valid date from 1900 to 2099, formatted with the Spark datetime pattern `layout`.

    A date gets the same pseudonym in every format.
    """

    layout: str

    # The two centuries have 73,049 days, which is the product of these radices.
    _FIRST_DAY, _LAST_DAY, _RADICES = "1900-01-01", "2099-12-31", (17, 4297)

    def is_valid(self, value):
        return F.try_to_date(value, self.layout).between(
            self._FIRST_DAY, self._LAST_DAY
        )

    def read(self, value):
        day_offset = F.datediff(
            F.try_to_date(value, self.layout), F.lit(self._FIRST_DAY)
        )
        low_radix = self._RADICES[1]
        return F.array(F.floor(day_offset / low_radix), day_offset % low_radix), F.lit(
            list(self._RADICES)
        )

    def write(self, value, digits):
        return F.date_format(self._date(digits), self.layout)

    def _date(self, digits: Column) -> Column:
        day_offset = (digits[0] * self._RADICES[1] + digits[1]).cast("int")
        return F.date_add(F.lit(self._FIRST_DAY), day_offset)


class UnambiguousDate(Date):
    """A date whose day exceeds 12 and so cannot be read as a month. Its pseudonym preserves this."""

    def allows(self, digits):
        return F.day(self._date(digits)) > 12


class Email(PiiFormat):
    """An email address.

    The top-level domain is preserved. Elsewhere, digits map to digits and letters to letters of the
    same alphabet and case. A letter outside `_ALPHABETS` maps to one of the same Unicode category
    in its block of 64 code points, which keeps it in the same or an adjacent script.
    """

    _ALPHABETS = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
        "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
        "αβγδεζηθικλμνξοπρςστυφχψω",
        "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    )
    _KINDS, _ROW = (r"\p{Ll}", r"\p{Lu}", r"\p{Lo}", r"\p{Mn}", r"\p{Mc}"), 64

    def read(self, value):
        characters = self._characters(value)
        digits = F.transform(
            characters, lambda char: F.position(char, self._alphabet(char)) - 1
        )
        return digits, F.transform(
            characters, lambda char: F.length(self._alphabet(char))
        )

    def write(self, value, digits):
        characters = F.zip_with(
            self._characters(value),
            digits,
            lambda char, digit: F.substring(
                self._alphabet(char), digit.cast("int") + 1, 1
            ),
        )
        return F.concat_ws(
            "", characters, F.lit("."), F.substring_index(value, ".", -1)
        )

    def _characters(self, value: Column) -> Column:
        return F.split(F.regexp_replace(value, r"\.[^.]*$", ""), "")

    def _alphabet(self, char: Column) -> Column:
        known_alphabets = (
            F.when(F.lit(letters).contains(char), letters)
            for letters in self._ALPHABETS
        )
        block_start = F.ascii(char) - F.ascii(char) % self._ROW
        hex_codes = F.transform(
            F.sequence(block_start, block_start + self._ROW - 1),
            lambda code: F.hex(code),
        )
        utf32_hex = F.concat_ws(
            "", F.transform(hex_codes, lambda code: F.lpad(code, 8, "0"))
        )
        block_chars = F.translate(
            F.decode(F.unhex(utf32_hex), "UTF-32"), "".join(self._ALPHABETS), ""
        )
        fallbacks = (
            F.when(char.rlike(k), F.regexp_replace(block_chars, f"[^{k}]", ""))
            for k in self._KINDS
        )
        return F.coalesce(*known_alphabets, *fallbacks, char)


_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?:\h?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# Country calling codes by maximum national number length.
_CALLING_CODES = {
    8: "45|47|65|852",
    9: "27|31|32|33|34|36|40|41|46|48|51|56|61|66|351|353|380|420|971|972",
    10: "7|20|30|44|52|57|63|64|81|82|84|90|91|92",
    11: "39|49|54|55|86",
}

# Matches the next digit of a phone number. Past the minimum length, the match stops at text that
# looks unrelated: a lone digit, two digits after a long group, a date or a time.
_PHONE_DIGIT_PATTERN = r"(?:\)?[ .-]?\(?\d)"
_TRAILING_PHONE_DIGIT_PATTERN = rf"(?:(?! \d(?!\d)|(?<=\d{{4}}) \d\d(?!\d)| \d\d[:/.]\d| \d{{4}}-\d\d-\d){_PHONE_DIGIT_PATTERN})"
_INTERNATIONAL_PHONE_PATTERN = "|".join(
    rf"(?:{codes})(?:(?<=\+\d\d)[ .-]?\(?0)?{_PHONE_DIGIT_PATTERN}{{7}}{_TRAILING_PHONE_DIGIT_PATTERN}{{0,{max_digits - 7}}}"
    for max_digits, codes in _CALLING_CODES.items()
)

# Thai, Lao, Burmese, Khmer, Japanese, Chinese and Korean text can adjoin an email address without a
# space, so the local part must be either entirely in these scripts or entirely outside them.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3000-\u9fff\uac00-\ud7ff\x{20000}-\x{3ffff}"
_SPACED_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_UNSPACED_LETTER = rf"[\p{{L}}\p{{M}}&&[{_UNSPACED_SCRIPT_RANGES}]]"
_EMAIL_PATTERN = (
    rf"(?:(?<![\d_{_SPACED_LETTER}])[\d_{_SPACED_LETTER}][\d._%+\-{_SPACED_LETTER}]{{0,63}}+"
    rf"|(?<!{_UNSPACED_LETTER}){_UNSPACED_LETTER}{{1,256}}+)"
    r"@(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}"
    rf"(?:{_SPACED_LETTER}{{2,24}}|{_UNSPACED_LETTER}{{2,24}})"
)

# A leading four-digit group that looks like a year is not a card network prefix.
_GROUPED_CARD_PATTERN = (
    r"(?!1[89]|2[01])[1-9]\d{3}(?:(?:[\h-]\d{4}){3}|[\h-]\d{6}[\h-]\d{4,5})"
)

# Public addresses start with 2 or 3, which distinguishes them from identifiers in source code.
_IPV6_GROUP_PATTERN = r"\p{XDigit}{1,4}"
_IPV6_PATTERN = (
    rf"[23]\p{{XDigit}}{{3}}"
    rf"(?:(?::{_IPV6_GROUP_PATTERN}){{7}}|(?::{_IPV6_GROUP_PATTERN}){{1,6}}::(?:{_IPV6_GROUP_PATTERN}(?::{_IPV6_GROUP_PATTERN}){{0,4}})?+)"
)


def _with_digit_boundaries(pattern: str) -> str:
    """Reject matches adjacent to a digit. Sufficient for formats with distinctive separators."""
    return rf"(?<!\d)(?:{pattern})(?!\d)"


def _with_number_boundaries(pattern: str) -> str:
    """Reject matches that are adjacent to a digit or part of a decimal number."""
    return rf"(?<!\d\.){_with_digit_boundaries(pattern)}(?!\.\d)"


def _with_word_boundaries(pattern: str) -> str:
    """Reject matches inside a number, identifier or hash. Adjacent non-ASCII letters are allowed."""
    return rf"(?<![A-Za-z]){_with_number_boundaries(pattern)}(?![A-Za-z])"


# When several patterns match at the same position, the first valid one takes precedence.
PII_FORMATS = (
    Email("email", _EMAIL_PATTERN),
    Iban("iban", _with_word_boundaries(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})")),
    Card("card", _with_word_boundaries(rf"[1-9]\d{{12,18}}|{_GROUPED_CARD_PATTERN}")),
    IpAddress("ip_address", _with_word_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}")),
    Ipv6Address("ipv6_address", _with_word_boundaries(_IPV6_PATTERN)),
    SocialSecurityNumber(
        "social_security_number", _with_digit_boundaries(r"\d{3}-\d\d-\d{4}")
    ),
    Phone("phone", r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"),
    Phone(
        "phone",
        _with_number_boundaries(
            r"(?:1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        ),
    ),
    Phone("phone", rf"\+(?:{_INTERNATIONAL_PHONE_PATTERN})(?!\d)", prefix_digits=3),
    Phone(
        "phone",
        rf"\+[2-9]{_PHONE_DIGIT_PATTERN}{{8}}{_TRAILING_PHONE_DIGIT_PATTERN}{{0,6}}(?!\d)",
        prefix_digits=3,
    ),
    Date("date", _with_digit_boundaries(r"\d{4}-\d\d-\d\d"), "yyyy-MM-dd"),
    Date("date", _with_digit_boundaries(r"\d{4}/\d\d/\d\d"), "yyyy/MM/dd"),
    Date("date", _with_number_boundaries(r"\d\d\.\d\d\.\d{4}"), "dd.MM.yyyy"),
    Date("date", _with_word_boundaries(r"\d\d?\.\d\d?\.\d{4}"), "d.M.yyyy"),
    Date("date", _with_digit_boundaries(r"\d\d-\d\d-\d{4}"), "dd-MM-yyyy"),
    UnambiguousDate("date", _with_digit_boundaries(r"\d\d-\d\d-\d{4}"), "MM-dd-yyyy"),
    Date("date", _with_digit_boundaries(r"\d\d/\d\d/\d{4}"), "MM/dd/yyyy"),
    UnambiguousDate("date", _with_digit_boundaries(r"\d\d/\d\d/\d{4}"), "dd/MM/yyyy"),
    Date("date", _with_digit_boundaries(r"\d\d?/\d\d?/\d{4}"), "M/d/yyyy"),
    UnambiguousDate("date", _with_digit_boundaries(r"\d\d/\d/\d{4}"), "d/M/yyyy"),
    Date(
        "date",
        _with_word_boundaries(rf"{_MONTH_PATTERN} \d\d?, \d{{4}}"),
        "MMMM d, yyyy",
    ),
    Date(
        "date", _with_word_boundaries(rf"\d\d? {_MONTH_PATTERN} \d{{4}}"), "d MMMM yyyy"
    ),
    Date(
        "date",
        _with_word_boundaries(rf"{_SHORT_MONTH_PATTERN} \d\d?, \d{{4}}"),
        "MMM d, yyyy",
    ),
    Date(
        "date",
        _with_word_boundaries(rf"\d\d? {_SHORT_MONTH_PATTERN} \d{{4}}"),
        "d MMM yyyy",
    ),
    Date(
        "date",
        _with_word_boundaries(rf"\d\d-(?:{_SHORT_MONTH_PATTERN}|May)-\d{{4}}"),
        "dd-MMM-yyyy",
    ),
    Date(
        "date",
        _with_word_boundaries(rf"\d\d/(?:{_SHORT_MONTH_PATTERN}|May)/\d{{4}}"),
        "dd/MMM/yyyy",
    ),
    Date("date", r"(?<!\d)\d{4}年\d\d?月\d\d?日", "yyyy年M月d日"),
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<bigint>")


def _count_digits(value: Column) -> Column:
    return F.regexp_count(value, F.lit(r"\d"))


def _slice_digits_with_radices(
    digits: Column, start: Column | int, count: Column
) -> tuple[Column, Column]:
    return F.slice(digits, start, count), F.array_repeat(F.lit(10), count)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the decimal digits in `value` with `digits`, in order."""
    parts = F.zip_with(
        F.split(value, r"\d"),
        digits,
        lambda separator, digit: F.concat_ws("", separator, digit),
    )
    return F.concat_ws("", parts)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(digits), weight_digit)
    return (
        F.aggregate(terms, F.lit(0).cast("bigint"), lambda total, term: total + term)
        % 10
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(value, r"^(.{4})(.*)$", "$2$1")
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
    )
