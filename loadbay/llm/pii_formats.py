"""Detection patterns, validation and format-preserving pseudonymization for each supported PII format."""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from loadbay.llm.feistel import FeistelCipher

_DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# English month names; the first three letters of each are its abbreviation.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
# Days of the month whose English ordinal suffix is not "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_VALID_SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
_HEX_DIGITS = "0123456789abcdef"


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_symbols(value: str, symbols: Iterable[str], pattern: str = r"\d") -> str:
    """Replace each match of ``pattern`` in ``value`` with the next symbol, preserving separators."""
    symbols = iter(symbols)
    return re.sub(pattern, lambda _: next(symbols), value)


def _get_alphabet(character: str) -> str:
    """Return the substitution alphabet: characters of the same category and case in the same Unicode range."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    return "".join(
        char
        for char in map(chr, range(start, start + 0x80))
        if unicodedata.category(char) == category
    )


def _permute_chars(
    value: str,
    cipher: FeistelCipher,
    tweak: str,
    is_valid: Callable[[str], object] = bool,
) -> str:
    return "".join(
        cipher.permute(
            value,
            [*map(_get_alphabet, value)],
            tweak,
            lambda chars: is_valid("".join(chars)),
        )
    )


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(match["value"])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_chars(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_symbols(match["value"], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    # Trailing groups may be unrelated words or numbers that follow the IBAN.
    groups = match["value"].split(" ")
    for count in range(len(groups), 0, -1):
        compact = "".join(groups[:count])
        country = compact[:2]
        check_digits = compact[2:4]
        account = compact[4:]
        if len(account) >= 11 and check_digits == _iban_check_digits(country, account):
            account = _permute_chars(account, cipher, f"iban {country}")
            replacement = (
                country
                + _iban_check_digits(country, account)
                + account
                + "".join(groups[count:])
            )
            return _replace_symbols(match["value"], replacement, r"\S")
    return None


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    if not _VALID_SSN_PATTERN.fullmatch(digits := _extract_digits(match["value"])):
        return None
    return _replace_symbols(
        match["value"],
        _permute_chars(digits, cipher, "ssn", _VALID_SSN_PATTERN.fullmatch),
    )


def _pseudonymize_phone(match: re.Match, cipher: FeistelCipher, kept: int) -> str:
    """Permute digits from index ``kept`` on, so a leading 1 does not affect how a North American number maps."""
    digits = _extract_digits(match["value"])
    return _replace_symbols(
        match["value"], digits[:kept] + _permute_chars(digits[kept:], cipher, "phone")
    )


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    raw_octets = match["value"].split(".")
    octets = [*map(int, raw_octets)]
    if max(octets) > 255:
        return None
    permuted = cipher.permute(
        octets, [_OCTETS_BY_LENGTH[len(str(octet))] for octet in octets], "ipv4"
    )
    return ".".join(
        str(octet).zfill(len(raw_octet))
        for octet, raw_octet in zip(permuted, raw_octets)
    )


def _permute_hex(value: str, cipher: FeistelCipher, tweak: str) -> str:
    lower = value.lower()
    permuted = cipher.permute(
        lower,
        [
            _HEX_DIGITS[10:] if symbol in _HEX_DIGITS[10:] else _get_alphabet(symbol)
            for symbol in lower
        ],
        tweak,
    )
    return _restore_case(value, permuted)


def _restore_case(original: str, permuted: Iterable[str]) -> str:
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(original, permuted)
    )


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return _permute_hex(match["value"], cipher, "ipv6")


def _pseudonymize_mac(match: re.Match, cipher: FeistelCipher) -> str | None:
    return (
        _permute_hex(match["value"], cipher, "mac")
        if _extract_digits(match["value"])
        else None
    )


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str | None:
    prefix, _, tld = match["value"].rpartition(".")
    if len(match["value"]) > 254:
        return None
    return f"{_restore_case(prefix, _permute_chars(prefix.encode().lower().decode(), cipher, 'email'))}.{tld}"


def _pseudonymize_secret(
    match: re.Match, cipher: FeistelCipher, needs: str = r"[^\W_]"
) -> str | None:
    """Pseudonymize a secret if it contains a match for the ``needs`` regex.

    For example, after ``password:`` only the presence of a digit distinguishes a secret from ordinary prose.
    """

    def has_non_hex_letter(value: str) -> bool:
        return any(
            character.isalpha() and character not in _HEX_DIGITS
            for character in value.lower()
        )

    if not re.search(needs, value := match["value"]):
        return None
    return (
        _permute_chars(value, cipher, "secret", has_non_hex_letter)
        if has_non_hex_letter(value)
        else _permute_hex(value, cipher, "hex")
    )


def _replace_groups(match: re.Match, replacements: dict[str, str]) -> str:
    """Return the match's ``value`` group with the given nested groups replaced."""
    parts, pos = [], match.start("value")
    for name in sorted(replacements, key=match.start):
        parts += match.string[pos : match.start(name)], replacements[name]
        pos = match.end(name)
    return "".join([*parts, match.string[pos : match.end("value")]])


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    has_month_name = match["month"].isalpha()
    # A date like 25/12/1990 is unambiguously day-first, so its pseudonym must be too.
    day_first = (
        not has_month_name
        and int(match["month"]) > 12
        and match.start("year") > match.start("month")
    )
    month_key, day_key = ("day", "month") if day_first else ("month", "day")
    month = (
        _SHORT_MONTHS.index(match[month_key][:3].title()) + 1
        if has_month_name
        else int(match[month_key])
    )
    try:
        ordinal = date(int(match["year"]), month, int(match[day_key])).toordinal()
    except ValueError:
        return None
    permuted = cipher.permute(
        [ordinal],
        [_DATE_ORDINAL_RANGE],
        "date",
        lambda candidate: not day_first or date.fromordinal(*candidate).day > 12,
    )
    permuted = date.fromordinal(*permuted)
    width = (
        2
        if match[day_key][0] == "0" or len(match[month_key]) == len(match[day_key]) == 2
        else 1
    )
    parts = {
        "year": str(permuted.year),
        month_key: f"{permuted.month:0{width}}",
        day_key: f"{permuted.day:0{width}}",
    }
    if has_month_name:
        month_name = (
            _MONTHS if match[month_key].title() in _MONTHS else _SHORT_MONTHS
        )[permuted.month - 1]
        parts[month_key] = (
            month_name.upper() if match[month_key].isupper() else month_name
        )
        if match["ending"]:
            parts["ending"] = _ORDINAL_SUFFIXES.get(permuted.day, "th")
    return _replace_groups(match, parts)


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` returns the pseudonym for a match's ``value`` group, or None if it is invalid."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, FeistelCipher], str | None]


def _compile_with_boundaries(
    pattern: str, then: str = r"(?![^\W_]|[.-]\d)"
) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word, decimal or identifier."""
    return re.compile(rf"(?<![^\W_])(?<!\d[.-])(?P<value>{pattern}){then}", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = "(?P<month>{})".format(
    "|".join(f"{name}|{name.upper()}" for name in _MONTHS + _SHORT_MONTHS)
)
_ORDINAL_DAY_PATTERN = rf"{_DAY}(?P<ending>st|nd|rd|th)?"
_DATE_END_PATTERN = r"(?:(?=T\d\d:)|(?![^\W_]|\.\d))"
_DATE_PATTERNS = (
    rf"{_YEAR}(?P<mark>[-/.]){_MONTH}(?P=mark){_DAY}",
    rf"{_MONTH}(?P<mark>[-/]){_DAY}(?P=mark){_YEAR}",
    rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    rf"{_MONTH_NAME_PATTERN}\.? {_ORDINAL_DAY_PATTERN},? {_YEAR}",
    rf"{_ORDINAL_DAY_PATTERN} (?:of )?{_MONTH_NAME_PATTERN}\.?,? {_YEAR}",
)
_EMAIL_PATTERN = r"(?<![\w.+-])[.+-]*+(?P<value>\w[\w.%+-]{0,63}+@(?:[^\W_][\w-]{0,62}+\.){1,8}[^\W\d_]{2,24})"
_SECRET_NAME_PATTERN = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)[\"']?[ \t]{0,4}"
_ASSIGNMENT = r"[=:][ \t]{0,4}"
_SECRET_VALUE = r"(?P<value>[\w+/][\w.+/-]{6,4094}[\w+/])"
_QUOTED_SECRET_PATTERN = rf"{_SECRET_NAME_PATTERN}{_ASSIGNMENT}(?P<quote>[\"'])(?P<value>\w[!#-&(-~]{{7,4095}})(?P=quote)"
_BARE_SECRET_PATTERN = (
    rf"(?:{_SECRET_NAME_PATTERN}{_ASSIGNMENT}[\"']?|Bearer ){_SECRET_VALUE}"
)
# Access key prefixes used by well-known services.
_SECRET_PREFIXES = "AIza|AKIA|gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abp]-"
_PREFIXED_SECRET_PATTERN = rf"\b(?:{_SECRET_PREFIXES})(?P<value>[\w-]{{16,255}})"
_PRIVATE_KEY_PATTERN = (
    r"-BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?P<value>[A-Za-z\d+/=\s]{32,8192}+)-----END"
)
_MAC_PATTERN = r"(?i:[\da-f]{2}(?P<mark>[:-])(?:[\da-f]{2}(?P=mark)){4}[\da-f]{2})"
_CARD_PATTERN = r"(?<!\+)[2-6]\d{3}(?:\d{9,15}|(?P<mark>[ -])(?:\d{4}(?P=mark)\d{4}(?P=mark)\d{1,7}|\d{6}(?P=mark)\d{4,5}))"
_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
_INTERNATIONAL_PHONE_PATTERN = r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}"

# Every PII value contains, or directly follows, a match of this pattern. Each alternative starts with a literal
# character, which ``re`` needs in order to skip non-matching text quickly.
PREFILTER_PATTERN = "|".join(
    [
        *(rf"{first}[0-9]*" for first in "0123456789@"),
        r"=[ \t]*[\"']|:[ \t]*[\"']",
        _SECRET_PREFIXES,
    ]
)

# Earlier formats take precedence when matches overlap.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    PiiFormat(
        "secret", re.compile(_PRIVATE_KEY_PATTERN, re.ASCII), _pseudonymize_secret
    ),
    PiiFormat(
        "secret", re.compile(_QUOTED_SECRET_PATTERN, re.ASCII), _pseudonymize_secret
    ),
    PiiFormat(
        "secret",
        re.compile(_BARE_SECRET_PATTERN, re.ASCII),
        partial(_pseudonymize_secret, needs=r"\d"),
    ),
    PiiFormat(
        "secret", re.compile(_PREFIXED_SECRET_PATTERN, re.ASCII), _pseudonymize_secret
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat("card", _compile_with_boundaries(_CARD_PATTERN), _pseudonymize_card),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}", then=r"(?![^\W_]|\.\d)"),
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(r"(?i:[\da-f]{4}(?:::?[\da-f]{1,4}){1,7})"),
        _pseudonymize_ipv6,
    ),
    PiiFormat("mac", _compile_with_boundaries(_MAC_PATTERN), _pseudonymize_mac),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_NORTH_AMERICAN_PHONE_PATTERN),
        partial(_pseudonymize_phone, kept=-10),
    ),
    *(
        PiiFormat(
            "date",
            _compile_with_boundaries(pattern, then=_DATE_END_PATTERN),
            _pseudonymize_date,
        )
        for pattern in _DATE_PATTERNS
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_INTERNATIONAL_PHONE_PATTERN),
        partial(_pseudonymize_phone, kept=2),
    ),
)
