"""PII formats: how each is detected, validated, encoded as symbols and rendered back to text.

All logic is built from Spark SQL expressions. ``symbols``, ``radices`` and ``render`` are only
evaluated for valid values, and ``render`` returns a valid value for any symbols below the radices.
"""

from abc import ABC, abstractmethod
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.llm.frames import let

# Lowercase Latin-1 letters whose uppercase form is also in Latin-1.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

# Number boundaries: a match must not be part of a word or of a longer dotted number.
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"


def interleave(segments: Column, values: Column) -> Column:
    """Rejoin the segments of a split string, with ``values`` in place of the separators."""
    return F.array_join(
        F.zip_with(segments, values, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_numbers(value: Column) -> Column:
    return _extract_all(value, r"\d+").cast("array<long>")


class Format(ABC):
    name: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column: ...

    @abstractmethod
    def radices(self, value: Column) -> Column: ...

    @abstractmethod
    def render(self, value: Column, symbols: Column) -> Column: ...


class CharacterFormat(Format):
    """Substitute each character within its alphabet, preserving the ``head`` and ``tail`` matches."""

    head = tail = ""
    alphabets = (digits, ascii_lowercase)

    def _part(self, value: Column, group_idx: int) -> Column:
        return F.regexp_extract(value, f"^({self.head})(.*?)({self.tail})$", group_idx)

    def _movable(self) -> str:
        characters = "".join(self.alphabets)
        return f"[{characters}{characters.upper()}]"

    def _characters(self, value: Column) -> Column:
        return _extract_all(self._part(value, 2), self._movable())

    def _alphabet(self, character: Column) -> Column:
        lower = F.lower(character)
        return F.coalesce(
            *[F.when(F.lit(a).contains(lower), a) for a in self.alphabets]
        )

    def symbols(self, value: Column) -> Column:
        characters = self._characters(value)
        return F.transform(
            characters, lambda c: F.position(F.lower(c), self._alphabet(c)) - 1
        )

    def radices(self, value: Column) -> Column:
        return F.transform(
            self._characters(value), lambda c: F.length(self._alphabet(c))
        )

    def render(self, value: Column, symbols: Column) -> Column:
        def render_char(old_char: Column, symbol: Column) -> Column:
            new_char = F.substring(self._alphabet(old_char), symbol.cast("int") + 1, 1)
            return F.when(old_char == F.lower(old_char), new_char).otherwise(
                F.upper(new_char)
            )

        segments = F.split(self._part(value, 2), self._movable())
        body = interleave(
            segments, F.zip_with(self._characters(value), symbols, render_char)
        )
        return let(
            F.concat(self._part(value, 1), body, self._part(value, 3)),
            self.with_checksum,
        )

    def with_checksum(self, value: Column) -> Column:
        return value


class Email(CharacterFormat):
    """Email addresses. The local part and domain are replaced; the top-level domain is preserved."""

    name = "email"
    pattern = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    tail = r"\.[A-Za-z]+"
    alphabets = (digits, ascii_lowercase, _ACCENTED)


class Secret(CharacterFormat):
    """Access keys with a well-known prefix, and long values assigned to a key, token or password."""

    name = "secret"
    head = (
        r"(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|[sp]k_(?:live|test)_|sk-(?=\w{20})"
        r"""|(?i:(?:api|access|secret)?(?:key|token)|secret|password)["']? ?(?:= ?["']?|: ?["'])"""
        r"(?=[A-Za-z_+/-]*+\d))"
    )
    pattern = head + r"[\w+/-]{16,}+"
    # Use a separate alphabet for a-f so hexadecimal values stay hexadecimal.
    alphabets = (digits, ascii_lowercase[:6], ascii_lowercase[6:])


class Card(CharacterFormat):
    """Luhn-valid payment cards. The first digit is preserved and the check digit is recomputed."""

    name = "card"
    pattern = (
        rf"{_NUMBER_START}(?:\d{{16}}|[2-6]\d{{12,18}}|\d{{4}}(?:[ -]\d{{4}}){{3}}"
        rf"|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}){_NUMBER_END}"
    )
    head = tail = r"\d"
    alphabets = (digits,)

    def _luhn_sum(self, value: Column) -> Column:
        def compute_term(digit: Column, idx: Column) -> Column:
            return F.when((idx % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

        terms = F.transform(
            F.reverse(_extract_all(value, r"\d").cast("array<int>")), compute_term
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(value) % 10 == 0

    def with_checksum(self, value: Column) -> Column:
        payload = F.left(value, F.length(value) - 1)
        check_digit = F.pmod(-self._luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10))
        return F.concat(payload, check_digit.cast("string"))


class Iban(CharacterFormat):
    """IBANs that pass the mod-97 check. The country is preserved; check digits are recomputed."""

    name = "iban"
    pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}"
        rf"(?: \d{{1,3}})?){_NUMBER_END}"
    )
    head = "...."

    def is_valid(self, value: Column) -> Column:
        return self.with_checksum(value) == value

    def with_checksum(self, value: Column) -> Column:
        country = F.left(value, F.lit(2))
        account = F.substring(value, 5, 64)
        characters = _extract_all(F.concat(account, country, F.lit("00")), r"\w")
        numbers = F.transform(characters, lambda c: F.conv(c, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)


class Phone(CharacterFormat):
    """North American and international numbers of 8 to 15 digits. The calling code is preserved."""

    name = "phone"
    pattern = (
        rf"{_NUMBER_START}(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+[1-9](?:(?:[ -]| ?\(|\) ?)?\d){{7,14}}){_NUMBER_END}"
    )
    # Zones 1 and 7 have one-digit codes; elsewhere the first two digits are preserved.
    head = r"\+[17]|\+\d\d|1(?=(?:\D*\d){10}$)|"
    alphabets = (digits,)


class SocialSecurity(Format):
    """US SSNs with an area from 001 to 899 (excluding 666) and a nonzero group and serial."""

    name = "ssn"
    pattern = (
        rf"{_NUMBER_START}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_NUMBER_END}"
    )

    def symbols(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[idx] for idx in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def render(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class IpAddress(Format):
    """IPv4 addresses. Each octet keeps its number of digits and never exceeds 255."""

    name = "ip"
    pattern = (
        rf"{_NUMBER_START}(?:(?:0|[1-9]\d?\d?)\.){{3}}(?:0|[1-9]\d?\d?){_NUMBER_END}"
    )

    def _by_width(
        self, value: Column, one_digit: int, two_digit: int, three_digit: int
    ) -> Column:
        return F.transform(
            _extract_numbers(value),
            lambda n: F.when(n < 10, one_digit)
            .when(n < 100, two_digit)
            .otherwise(three_digit),
        )

    def is_valid(self, value: Column) -> Column:
        return F.array_max(_extract_numbers(value)) <= 255

    def symbols(self, value: Column) -> Column:
        return F.zip_with(
            _extract_numbers(value),
            self._by_width(value, 0, 10, 100),
            lambda a, b: a - b,
        )

    def radices(self, value: Column) -> Column:
        return self._by_width(value, 10, 90, 156)

    def render(self, value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            symbols, self._by_width(value, 0, 10, 100), lambda a, b: a + b
        )
        return F.array_join(octets.cast("array<string>"), ".")


class Date(Format):
    """Dates from 1900 to 2099, formatted as 1987-03-24, 1987/03/24, 24.03.1987 or 03/24/1987."""

    name = "date"
    pattern = (
        rf"{_NUMBER_START}(?:(?:19|20)\d\d[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./](?:19|20)\d\d)"
        rf"(?:(?=T\d)|{_NUMBER_END})"
    )
    layouts = {
        r"^\d{4}-..-": "yyyy-MM-dd",
        r"^\d{4}/../": "yyyy/MM/dd",
        r"^..\...\.": "dd.MM.yyyy",
        r"^../../": "MM/dd/yyyy",
    }
    first_day = date(1900, 1, 1)
    # These radices multiply to 73,049, the number of days from 1900 through 2099.
    day_radices = (17, 4297)

    def _day(self, value: Column) -> Column:
        layouts = self.layouts.items()
        dates = [
            F.when(value.rlike(regex), F.try_to_date(value, fmt))
            for regex, fmt in layouts
        ]
        return F.datediff(F.coalesce(*dates), F.lit(self.first_day.isoformat()))

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def symbols(self, value: Column) -> Column:
        radix = self.day_radices[1]
        return let(
            self._day(value), lambda day: F.array(F.floor(day / radix), day % radix)
        )

    def radices(self, value: Column) -> Column:
        return F.lit(list(self.day_radices))

    def render(self, value: Column, symbols: Column) -> Column:
        day_offset = (symbols[0] * self.day_radices[1] + symbols[1]).cast("int")
        day = F.date_add(F.lit(self.first_day.isoformat()), day_offset)
        layouts = self.layouts.items()
        formatted = [
            F.when(value.rlike(regex), F.date_format(day, fmt))
            for regex, fmt in layouts
        ]
        return F.coalesce(*formatted)


# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    Email(),
    Secret(),
    Iban(),
    Card(),
    SocialSecurity(),
    IpAddress(),
    Date(),
    Phone(),
)

# Every value of every format contains one of these, so texts with no match can skip the full search.
PII_PREFILTER_PATTERN = r"[\d@=:_-]|A[KS]IA"
