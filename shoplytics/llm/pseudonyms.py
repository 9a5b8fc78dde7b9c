"""Format-preserving pseudonyms for personal data in texts.

Each value found is validated, read as a number below the count of values its
format allows, and mapped to another such number by a keyed Feistel network.
The mapping is one-to-one, so equal values get equal pseudonyms in all
documents, different values stay different, and the holder of the key can undo it.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, tweak: str, undo: bool = False) -> int:
    """Map 0 .. size - 1 one-to-one onto itself; undo reverses it."""
    left = max(1, int(size ** 0.5))
    while left * left < size:
        left += 1

    def mask(k: int, half: int) -> int:
        data = b"%s|%d|%d|%d" % (tweak.encode(), size, k, half)
        return int.from_bytes(hashlib.blake2b(data, digest_size=16, key=key[:64]).digest(), "big")

    while True:
        a, b = divmod(value, left)
        for k in (reversed(range(ROUNDS)) if undo else range(ROUNDS)):
            sign = -1 if undo else 1
            if k % 2:
                a = (a + sign * mask(k, b)) % left
            else:
                b = (b + sign * mask(k, a)) % left
        value = a * left + b
        if value < size:  # else walk on along the cycle until the value fits
            return value


def _luhn_digit(payload: str) -> int:
    """The digit that completes a card number."""
    total = sum(sum(divmod(int(c) * 2, 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(payload)))
    return -total % 10


def _refilled(value: str, digits: str) -> str:
    """The value with its digits replaced one by one."""
    new = iter(digits)
    return re.sub("[0-9]", lambda _: next(new), value)


Change = Callable[[int, int, str], int]


def _card(value: str, change: Change) -> str | None:
    digits = re.sub("[^0-9]", "", value)
    if not 13 <= len(digits) <= 19 or _luhn_digit(digits[:-1]) != int(digits[-1]) or not int(digits):
        return None
    low = 10 ** (len(digits) - 2) if digits[0] != "0" else 0
    size = 10 ** (len(digits) - 1) - low if low else 10 ** (len(digits) - 2)
    payload = str(low + change(int(digits[:-1]) - low, size, "card")).zfill(len(digits) - 1)
    return _refilled(value, payload + str(_luhn_digit(payload)))


#: Country codes: no code begins with another one, so separators aren't needed to find it.
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")


def _phone(value: str, change: Change) -> str | None:
    digits = re.sub("[^0-9]", "", value)
    if not 7 <= len(digits) <= 15:
        return None
    if value[0] == "+":  # the country stays, as does the layout
        fixed = _COUNTRY.match(digits)[0]
        low, high = 0, 10 ** (len(digits) - len(fixed))
    else:  # national layouts differ in how they begin: 00, 0, 1 to 5 or 6 to 9
        fixed, unit = "", 10 ** (len(digits) - 1)
        bounds = [0, unit // 10, unit, 6 * unit, 10 * unit]
        k = bisect_right(bounds, int(digits))
        low, high = bounds[k - 1 : k + 1]
    rest = digits[len(fixed):]
    return _refilled(value, fixed + str(low + change(int(rest) - low, high - low, "phone" + fixed)).zfill(len(rest)))


def _ip(value: str, change: Change) -> str | None:
    parts = value.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    number = change(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _ipv6(value: str, change: Change) -> str | None:
    """Another address whose groups have as many digits; an abbreviated one is linked to the full one."""
    try:
        groups = [int(g, 16) for g in ipaddress.IPv6Address(value).exploded.split(":")]
    except ValueError:
        return None
    if sum(g > 0 for g in groups) < 3:  # loopback, local and unset addresses tell nothing about anyone
        return None
    lengths = [len(f"{g:x}") if g else 0 for g in groups]
    number, size = 0, 1
    for g, n in zip(groups, lengths):
        if n:
            number, size = number * 15 * 16 ** (n - 1) + g - 16 ** (n - 1), size * 15 * 16 ** (n - 1)
    number, new = change(number, size, f"ipv6{lengths}"), []
    for n in reversed([n for n in lengths if n]):
        number, rest = divmod(number, 15 * 16 ** (n - 1))
        new.append(rest + 16 ** (n - 1))
    write = lambda g: f"{new.pop():0{len(g[0])}x}" if int(g[0], 16) else g[0]
    result = re.sub("[0-9A-Fa-f]+", write, value)
    return result.upper() if value.upper() == value else result


def _ssn(value: str, change: Change) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = 898  # 001 to 899 without 666
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(change(number, areas * 99 * 9999, "ssn"), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _iban(value: str, change: Change) -> str | None:
    plain = value.replace(" ", "")
    as_number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(plain) <= 34 or as_number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _letters_and_digits(plain[4:], change, "iban" + plain[:2])
    check = 98 - as_number(body + plain[:2] + "00") % 97
    new = iter(f"{plain[:2]}{check:02d}{body}")
    return re.sub("[^ ]", lambda _: next(new), value)


_KINDS = ((re.compile("[0-9]"), "0123456789"), (re.compile("[a-z]"), "abcdefghijklmnopqrstuvwxyz"),
          (re.compile("[A-Z]"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _letters_and_digits(value: str, change: Change, kind: str) -> str:
    """Each digit and ASCII letter replaced by one of its kind; the rest stays."""
    sets = [next((s for p, s in _KINDS if p.match(c)), c) for c in value]
    number, size = 0, 1
    for c, s in zip(value, sets):
        number, size = number * len(s) + s.index(c), size * len(s)
    number, out = change(number, size, kind + "".join(s[0] if len(s) > 1 else "." for s in sets)), []
    for s in reversed(sets):
        number, k = divmod(number, len(s))
        out.append(s[k])
    return "".join(reversed(out))


def _email(value: str, change: Change) -> str:
    """Another name at the same domain; capitals stay where they are and don't matter otherwise."""
    name, _, domain = value.rpartition("@")
    small = re.sub("[A-Z]+", lambda m: m[0].lower(), name)
    new = _letters_and_digits(small, change, "email" + domain.lower())
    return "".join(n.upper() if "A" <= c <= "Z" else n for c, n in zip(name, new)) + "@" + domain


def _secret(value: str, change: Change) -> str:
    hexadecimal = re.fullmatch("[0-9a-f]+|[0-9A-F]+", value)
    if not hexadecimal:
        return _letters_and_digits(value, change, "secret")
    new = f"{change(int(value, 16), 16 ** len(value), 'hex'):0{len(value)}x}"
    return new.upper() if value.upper() == value else new


def _date_shape(day: date) -> tuple[bool, int]:
    """What tells how a date is written and read: digits of the month, and whether the day has one or may be a month."""
    return day.month > 9, (day.day > 9) + (day.day > 12)


@lru_cache(maxsize=None)
def _days_like(shape: tuple[bool, int]) -> list[int]:
    return [n for n in range(FIRST_DAY, LAST_DAY + 1) if _date_shape(date.fromordinal(n)) == shape]


def _date(value: str, change: Change) -> str | None:
    """Another date of the same shape, so that it fits the layout and is read in the same order."""
    parts = re.split("([^0-9])", value)
    orders = [(0, 2, 4)] if len(parts[0]) == 4 else [(4, 0, 2), (4, 2, 0)] if parts[1] == "/" else [(4, 2, 0)]
    for order in orders:
        try:
            day = date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None
        shape = _date_shape(day)
        days = _days_like(shape)
        new = date.fromordinal(days[change(bisect_left(days, day.toordinal()), len(days), f"date{shape}")])
        for i, n in zip(order, (new.year, new.month, new.day)):
            parts[i] = str(n).zfill(len(parts[i]))
        return "".join(parts)
    return None


#: Month names in English, German, French and Spanish, and English short forms.
MONTHS = (
    "january february march april may june july august september october november december",
    "januar februar märz april mai juni juli august september oktober november dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "jan feb mar apr may jun jul aug sep oct nov dec",
)
_MONTH_NUMBER = {name: n for names in MONTHS for n, name in enumerate(names.split(), 1)}
_MONTH = f"(?i:{'|'.join(sorted(_MONTH_NUMBER, key=len, reverse=True))})"


def _ordinal(day: int) -> str:
    return "th" if 10 < day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


@lru_cache(maxsize=None)
def _days_of_month(month: int, digits: int, ordinal: str) -> list[int]:
    days = map(date.fromordinal, range(FIRST_DAY, LAST_DAY + 1))
    return [d.toordinal() for d in days if d.month == month and len(str(d.day)) == digits and ordinal in ("", _ordinal(d.day))]


def _named_date(value: str, change: Change) -> str | None:
    """Another day and year in the month that is named."""
    day, year = re.findall("[0-9]+", value)
    month = _MONTH_NUMBER[re.search(rf"(?<![^\W\d_]){_MONTH}(?![^\W\d_])", value)[0].lower()]
    ordinal = (re.search("(?<=[0-9])(?:st|nd|rd|th)", value) or [""])[0]
    try:
        number = date(int(year), month, int(day)).toordinal()
    except ValueError:
        return None
    days = _days_of_month(month, len(str(int(day))), ordinal)
    at = bisect_left(days, number)
    if at == len(days) or days[at] != number:
        return None
    new = date.fromordinal(days[change(at, len(days), f"date{month},{len(str(int(day)))}{ordinal}")])
    return _refilled(value, "".join(str(n).zfill(len(old)) for old, n in ((day, new.day), (year, new.year))))


def _short_date(value: str, change: Change) -> str | None:
    """A date with two digits for the year, read as 1950 to 2049 and kept in these years."""
    first, second, year = value.split("/")
    new = _date(f"{first}/{second}/{1900 + int(year) + 100 * (int(year) < 50)}", change)
    while new is not None and not 1950 <= int(new[-4:]) < 2050:  # walk on along the cycle
        new = _date(new, change)
    return new and new[:-4] + new[-2:]


#: (kind, pattern, replacement), the first that matches and is valid counts.
#: Dates are y-m-d, d.m.y, or m/d/y and, where that is no date, d/m/y, or name the month. Secrets are long values assigned to names such as api_key.
FORMATS: tuple[tuple[str, str, Callable[[str, Change], str | None]], ...] = (
    ("email", r"[A-Za-z0-9._%+À-ɏ-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    ("secret", r"(?i:(?<=key)|(?<=token)|(?<=secret)|(?<=password))\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{16,}", None),
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban),
    ("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])", _card),
    ("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ssn),
    ("date", r"(?<![0-9])(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![0-9])", _date),
    ("date", r"(?<![0-9/])[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(?![0-9/])", _short_date),
    ("date", rf"(?<![0-9.,])[0-9]{{1,2}}(?:st|nd|rd|th|\.)? (?:of |de )?{_MONTH}\.?,? (?:de )?[0-9]{{4}}(?![0-9])"
             rf"|(?<![^\W_]){_MONTH}\.? [0-9]{{1,2}}(?:st|nd|rd|th)?,? [0-9]{{4}}(?![0-9])", _named_date),
    ("ip", r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])", _ipv6),
    ("ip", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _ip),
    ("phone", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
              r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", _phone),
    # 01 23 45 67 89, 044 668 18 00, 020 7946 0958, 030 1234567; 612 345 678, 612 34 56 78, 91 234 56 78
    ("phone", r"(?<![0-9.,/+$€£-])(?<![$€£] )(?:0[1-9]([ .-]?)[0-9]{2}(?:\1[0-9]{2}){3}|0[1-9][0-9]([ .-])[0-9]{3}\2[0-9]{2}\2[0-9]{2}"
              r"|(?:0[1-9][0-9]{0,3}|\(0[1-9][0-9]{0,3}\))(?:[ -][0-9]{3,4}[ -][0-9]{3,4}|(?: ?[/-] ?| )[0-9]{6,8})"
              r"|[6-9][0-9]{2}([ -])[0-9]{3}\3[0-9]{3}|[6-9][0-9]{2}(?: [0-9]{2}){3}|[6-9][0-9] [0-9]{3} [0-9]{2} [0-9]{2})(?![0-9])"
              r"(?! ?(?:[$€£%]|(?i:euros?|eur|usd|gbp|chf|dollars?|pounds?|francs?|dólares|yen)\b))", _phone),
)
_PATTERNS = [(kind, re.compile(pattern), new) for kind, pattern, new in FORMATS]


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, dict[str, int]]:
    """The text with its valid personal data replaced, and how many values of each kind were."""
    counts: dict[str, int] = {}

    @lru_cache(maxsize=None)
    def change(value: int, size: int, kind: str) -> int:
        return permute(value, size, key, kind, undo)

    # a piece is (text, whether it is final); what one format has replaced, no other one changes
    pieces = [(text, False)]
    for kind, pattern, replace in _PATTERNS:
        after = []
        for piece, final in pieces:
            at = 0
            for found in () if final else pattern.finditer(piece):
                start, value = found.start(), found[0]
                if kind == "secret":
                    start += len(value) - len(re.search(r"[A-Za-z0-9+/_-]+\Z", value)[0])
                    value, new = piece[start : found.end()], None
                    new = _secret(value, change)
                else:
                    new = replace(value, change)
                if new is not None:
                    after += [(piece[at:start], False), (new, True)]
                    at = found.end()
                    counts[kind] = counts.get(kind, 0) + 1
            after.append((piece[at:], final))
        pieces = after
    return "".join(piece for piece, _ in pieces), counts


def pseudonymise_texts(docs: DataFrame, key: bytes, text_column: str = "text",
                       counts_column: str | None = "replaced", undo: bool = False) -> DataFrame:
    """docs with personal data in its text column replaced by pseudonyms.

    counts_column (None: no such column) maps each kind of data to the number
    of values replaced; a column of that name gives way. Null and empty texts
    and all other columns stay as they are. Numbers that fail their check
    (card and account check digits, dates that don't exist) aren't personal
    data and stay too.
    """
    names = [c for c in docs.columns if c != counts_column]
    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    place = names.index(text_column)
    schema = rows.schema if counts_column is None else rows.select("*").schema.add(counts_column, MapType(StringType(), IntegerType()))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            likely = pc.fill_null(pc.match_substring_regex(texts, r"[0-9@]|(?i:key|token|secret|password)\s*[=:]"), False)
            changed: list[str] = []
            counts: list[dict[str, int]] = [{}] * len(texts)
            for i in pc.indices_nonzero(likely).to_pylist():
                text, counts[i] = pseudonymise(texts[i].as_py(), key, undo)
                changed.append(text)
            columns = list(batch.columns)
            columns[place] = pc.replace_with_mask(texts, likely, pa.array(changed, texts.type))
            if counts_column is not None:
                columns.append(pa.array([list(c.items()) for c in counts], pa.map_(pa.string(), pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(replace, schema)
