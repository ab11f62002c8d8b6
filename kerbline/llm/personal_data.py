"""Detect personal data (PII) in a text and generate format-preserving surrogate values.

A mention's *identity* is its value with case and separators normalized away. Mentions with the same kind and identity
refer to the same entity, regardless of formatting. A surrogate is generated per identity and then formatted to match
each mention.
"""

import hmac
import re
import string
from collections.abc import Callable, Iterator
from random import Random
from typing import NamedTuple

from kerbline.llm import names

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
PHONE = "phone"
IP_ADDRESS = "ip address"

# After this many collisions, assume the format's value space is nearly exhausted and generate longer surrogates.
_ATTEMPTS_PER_FORMAT = 12

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_WORD_PATTERN = re.compile(r"[^\W\d_]++(?:[-'][^\W\d_]{2,}+)*+")

# Inclusive range of letters to sample surrogates from, per Unicode script.
_SCRIPT_LETTER_RANGES = {
    "ARABIC": "اغ",
    "CJK": "一龥",
    "CYRILLIC": "ая",
    "DEVANAGARI": "कह",
    "GREEK": "αρ",
    "HANGUL": "가힣",
    "HEBREW": "את",
    "HIRAGANA": "あん",
    "KATAKANA": "アン",
    "LATIN": "az",
    "THAI": "กฮ",
}

_NAME_PREFIX_PATTERN = "|".join(
    [*names.TITLES, *map(str.title, names.GIVEN_NAME_KINDS)]
)
# RE2 prefilter that matches every text containing a mention and is far cheaper than full detection.
MENTION_PREFILTER_PATTERN = rf"[0-9@:=_]|AKIA|(?:{_NAME_PREFIX_PATTERN})\.? \p{{Lu}}"


class Mention(NamedTuple):
    start: int
    stop: int
    kind: str
    identity: str


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to a partial card number."""
    values = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(value - 9 * (value > 9) for value in values) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Return the two check digits of an international bank account number (IBAN)."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02d}"


class _Detector(NamedTuple):
    """A regex whose last group captures the value, and a validator for the value's normalized identity."""

    kind: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool] = bool


_DETECTORS = (
    _Detector(
        EMAIL, re.compile(r"(?<![\w.+-])[.+-]*+(\w[\w.+-]*+@[\w-]++(?:\.[\w-]++)++)")
    ),
    _Detector(
        SECRET,
        re.compile(
            r"(?ai)(?:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)[^\w\n:=]{0,8}[:=][^\w\n]{0,8}"
            r"(\w[\w+/-]{7,}+)"
        ),
        lambda value: not value.isalpha(),
    ),
    _Detector(
        SECRET, re.compile(r"(?a)\b(?:AKIA|gh[opsu]_|sk_live_)([A-Za-z0-9]{16,}+)")
    ),
    _Detector(
        IBAN,
        re.compile(r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?)\b"),
        lambda value: value[2:4] == iban_check_digits(value[:2], value[4:]),
    ),
    _Detector(
        CARD,
        re.compile(
            r"(?a)(?<!\d\.)\b(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b"
        ),
        lambda value: value[-1] == luhn_check_digit(value[:-1]),
    ),
    _Detector(SSN, re.compile(r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])")),
    _Detector(
        PHONE,
        re.compile(
            r"(?a)(?<!\d\.)(\(\d{3}\)[ -]?\d{3}[ .-]\d{4}|\b\d{3}[ .-]\d{3}[.-]\d{4})\b"
        ),
    ),
    _Detector(
        PHONE,
        re.compile(
            r"(?a)(?<!\w)\+(?:[17]|\d\d)[ .-]?(\(?\d++\)?(?:[ .-]\d{2,8}\b){0,4})"
        ),
        lambda value: 7 <= len(value) <= 13,
    ),
    _Detector(
        IP_ADDRESS,
        re.compile(
            rf"(?a)(?<!\d\.)\b({_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})\b(?!\.\d)"
        ),
    ),
)


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions in a text, in order. Overlaps are resolved by earliest start, then by longest match."""
    candidates = [*_find_pattern_mentions(text), *_find_name_mentions(text)]
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.stop)
    ):
        if not mentions or mention.start >= mentions[-1].stop:
            mentions.append(mention)
    return mentions


def generate_surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate a surrogate identity that is deterministic in the arguments and cannot be derived without the key."""
    rng = _make_keyed_rng(key, kind, identity, attempt)
    extra_length = attempt // _ATTEMPTS_PER_FORMAT
    if kind == EMAIL:
        user, domain = identity.split("@")
        host, _, tld = domain.rpartition(".")
        return f"{_randomize_characters(user + '0' * extra_length, rng)}@{_randomize_characters(host, _make_keyed_rng(key, domain))}.{tld}"
    if kind == SECRET and set(identity) <= set(string.hexdigits):
        return "".join(rng.choices("0123456789abcdef", k=len(identity) + extra_length))
    if kind == IBAN:
        account = _randomize_characters(identity[4:] + "0" * extra_length, rng)
        return identity[:2] + iban_check_digits(identity[:2], account) + account
    if kind == CARD:
        digits = identity[:2] + _randomize_characters(
            identity[2:-1] + "0" * extra_length, rng
        )
        return digits + luhn_check_digit(digits)
    if kind == IP_ADDRESS:
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        octets = (
            rng.choice(range(256 * extra_length) or ranges_by_width[len(octet)])
            for octet in identity.split(".")
        )
        return ".".join(map(str, octets))
    if kind in (SECRET, SSN, PHONE):
        return _randomize_characters(identity + "0" * extra_length, rng)
    return names.generate_surrogate_name(
        kind, identity, rng, syllables=attempt if attempt < 3 else 3 + extra_length
    )


def format_surrogate(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate identity to match the case, separators and gendered suffix of a mention."""
    if kind in (IBAN, CARD, SSN, PHONE):
        characters = iter(surrogate)
        return "".join(
            next(characters) if old.isalnum() else old for old in mention
        ) + "".join(characters)
    if kind in (EMAIL, SECRET, IP_ADDRESS):
        if mention.isupper():
            return surrogate.upper()
        pairs = zip(mention.ljust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    if (
        kind == names.FAMILY_NAME
        and names.to_masculine(mention.lower()) != mention.lower()
    ):
        surrogate = names.to_feminine(surrogate)
    return surrogate.upper() if mention.isupper() else surrogate.capitalize()


def _normalize_identity(kind: str, value: str) -> str:
    if kind in (IBAN, CARD, SSN, PHONE):
        return "".join(filter(str.isalnum, value))
    return (
        names.to_masculine(value.lower())
        if kind == names.FAMILY_NAME
        else value.lower()
    )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern, is_valid in _DETECTORS:
        for match in pattern.finditer(text):
            if is_valid(identity := _normalize_identity(kind, match[1])):
                yield Mention(*match.span(1), kind, identity)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names that start with a title or known given name, and yield every capitalized occurrence of their parts."""
    capitalized = [
        match for match in _WORD_PATTERN.finditer(text) if match[0][0].isupper()
    ]

    def get_next_name_part(index: int) -> str | None:
        """Return the next word of the same name, if any, skipping a middle initial."""
        for word, next_word in zip(
            capitalized[index : index + 2], capitalized[index + 1 : index + 3]
        ):
            is_abbreviation = word[0] in names.TITLES or len(word[0]) == 1
            if text[word.end() : next_word.start()] not in (
                (" ", ". ") if is_abbreviation else (" ",)
            ):
                return None
            if len(next_word[0]) > 1:
                return next_word[0]
        return None

    kind_by_word = {}
    for index, word in enumerate(match[0] for match in capitalized):
        if (
            word in names.TITLES
            and (first_part := get_next_name_part(index))
            and first_part not in names.TITLES
        ):
            if family_name := (
                get_next_name_part(index + 1)
                if first_part == capitalized[index + 1][0]
                else None
            ):
                kind_by_word.setdefault(
                    first_part.lower(),
                    names.GIVEN_NAME_KINDS.get(first_part.lower(), names.TITLES[word]),
                )
            family_name = (family_name or first_part).lower()
            kind_by_word.setdefault(
                family_name, names.GIVEN_NAME_KINDS.get(family_name, names.FAMILY_NAME)
            )
        elif (
            word.istitle()
            and word.lower() in names.GIVEN_NAME_KINDS
            and (family_name := get_next_name_part(index))
        ):
            for part in (word.lower(), family_name.lower()):
                kind_by_word.setdefault(
                    part, names.GIVEN_NAME_KINDS.get(part, names.FAMILY_NAME)
                )

    for match in capitalized:
        if kind := kind_by_word.get(match[0].lower()):
            yield Mention(*match.span(), kind, _normalize_identity(kind, match[0]))


def _make_keyed_rng(key: bytes, *seed_parts: object) -> Random:
    return Random(hmac.digest(key, "\n".join(map(str, seed_parts)).encode(), "sha256"))


def _randomize_characters(value: str, rng: Random) -> str:
    """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""

    def randomize_character(character: str) -> str:
        if character.isalpha():
            first, last = _SCRIPT_LETTER_RANGES.get(
                names.get_unicode_script(character), "az"
            )
            letter = chr(rng.randint(ord(first), ord(last)))
            return letter.upper() if character.isupper() else letter
        return rng.choice(string.digits) if character.isalnum() else character

    return "".join(map(randomize_character, value))
