"""Format-preserving pseudonymization of PII using built-in Spark functions.

Each match is validated first: cards with the Luhn checksum, IBANs with mod 97, dates against the calendar, and other
formats with range checks. Its symbols are then permuted by the keyed network in ``feistel`` and written back in the
original layout, so a pseudonym keeps the format and validity of its source value. The mapping is deterministic and
one-to-one across documents, regardless of how a value is formatted, and needs no shuffle or lookup table.

Candidate matches may overlap. All are validated before the leftmost valid ones are replaced, so an invalid match
cannot prevent detection of a valid value that starts inside it.

The Feistel network is modeled on FF1 but does not implement that standard. The key is passed as data rather than as a
literal to keep it out of query plans.
"""

import calendar
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    find_in_set,
    forall,
    format_string,
    greatest,
    instr,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from starcast.llm.expressions import find_all, let
from starcast.llm.feistel import permute, symbol
from starcast.sources.tables import create_local_df

# Do not match inside a word or a longer dotted number. A trailing time or phone extension is allowed.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_END_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.[0-9])|(?=T[0-9]{2}:|(?:x|ext\.? ?)[0-9]))"
_DIGIT, _ALPHANUMERIC = "[0-9]", "[A-Za-z0-9]"

# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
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
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Country calling codes (E.164), keyed by national number length (the minimum where the length varies).
CALLING_CODES = {
    8: "32 36 45 47 51 53 64 65 216 370 371 386 852 965 971 972 974",
    9: "27 31 33 34 39 40 41 46 48 49 56 60 61 66 81 82 84 94 212 254 351 353 358 380 420 421 966",
    10: "7 20 30 44 52 54 55 57 58 62 63 86 90 91 92 98 234 880",
}

MONTHS = "January February March April May June July August September October November December".split()
FIRST_YEAR, LAST_YEAR = 1900, 2099

_SHORT_MONTHS = [name[:3] for name in MONTHS]
# Skip the trunk prefix, as in +44 (0)20, because it is not part of the number.
_DIALLED_DIGIT = r"(?!(?<=\()0\))[0-9]"
_DATE_FIELD = f"{_ALPHANUMERIC}+"
# Days of the year, encoded as 100 * month + day and permuted only within their group. Dates in a group have the same
# digit counts, and either all or none of their days are <= 12, so a pseudonym parses with the original field order.
_DAY_GROUPS = [
    [
        100 * month + day
        for month in months
        for day in days
        if day <= calendar.mdays[month]
    ]
    for months in (range(1, 10), range(10, 13))
    for days in (range(1, 10), range(10, 13), range(13, 32))
] + [[229]]
_DAY_RANGES = [
    (prev_end + 1, end)
    for prev_end, end in pairwise(accumulate(map(len, _DAY_GROUPS), initial=0))
]
_LEAP_DAY_INDEX = 366


@dataclass(frozen=True)
class PiiFormat:
    """A textual format for one type of PII. Formats with the same ``kind`` share a permutation.

    ``symbols`` parses a ``regex`` match, returning null if invalid; ``write`` renders new values in the same layout.
    """

    kind: str
    regex: str
    symbols: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _regex_alternation(words: str) -> str:
    return f"(?:{words.replace(' ', '|')})"


def _extract_digits(value: Column) -> Column:
    return find_all(value, _DIGIT).cast("array<int>")


def _replace_matches(template: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``template`` with the elements of ``replacements``."""
    parts = zip_with(
        split(template, pattern),
        replacements,
        lambda prefix, item: concat_ws("", prefix, item),
    )
    return array_join(parts, "")


def _range_preserving_symbol(value: Column, *ranges: tuple[int, int]) -> Column:
    """Return a symbol restricted to the range containing ``value``, or null if no range contains it."""
    return coalesce(
        *(
            when(value.between(low, high), symbol(value, low, high))
            for low, high in ranges
        )
    )


def _null_if_incomplete(symbols: Column) -> Column:
    return let(
        symbols, lambda items: when(forall(items, lambda x: x.isNotNull()), items)
    )


def _digit_symbols(digits: Column, n_fixed: int) -> Column:
    """Convert digits to symbols, keeping the first ``n_fixed`` constant under permutation."""
    return transform(
        digits,
        lambda d, i: when(i < n_fixed, symbol(d, d, d)).otherwise(symbol(d, 0, 9)),
    )


def _format_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, _DIGIT, digits)


def _luhn_check_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return pmod(
        aggregate(
            transform(reverse(payload), apply_weight), lit(0), lambda acc, d: acc - d
        ),
        10,
    )


def _parse_card(value: Column) -> Column:
    digits = _extract_digits(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    return when(
        _luhn_check_digit(payload) == element_at(digits, -1), _digit_symbols(payload, 1)
    )


def _format_card(value: Column, payload: Column) -> Column:
    return _format_digits(value, array_append(payload, _luhn_check_digit(payload)))


def _iban_check_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 2), lit("00"))
    return format_string(
        "%02d", 98 - aggregate(find_all(rotated, _ALPHANUMERIC), lit(0), update_mod97)
    )


def _parse_iban(value: Column) -> Column:
    account_digits = _extract_digits(substr(value, lit(5)))
    return when(
        substring(value, 3, 2) == _iban_check_digits(value),
        _digit_symbols(account_digits, 0),
    )


def _format_iban(value: Column, digits: Column) -> Column:
    raw_iban = concat(
        substring(value, 1, 4), _format_digits(substr(value, lit(5)), digits)
    )
    return let(raw_iban, lambda iban: overlay(iban, _iban_check_digits(iban), 3))


def _parse_nanp_phone(value: Column) -> Column:
    """Parse the last ten digits. Area and exchange codes with a valid first digit (2-9) stay valid when permuted."""

    def to_symbol(digit: Column, i: Column) -> Column:
        return when(
            i.isin(0, 3), _range_preserving_symbol(digit, (0, 1), (2, 9))
        ).otherwise(symbol(digit, 0, 9))

    return transform(F.slice(_extract_digits(value), -10, 10), to_symbol)


def _format_nanp_phone(value: Column, digits: Column) -> Column:
    return _format_digits(
        value, concat(array_repeat(lit(1), size(_extract_digits(value)) - 10), digits)
    )


def _parse_international_phone(value: Column) -> Column:
    calling_code = regexp_extract(
        value, rf"^\+({_regex_alternation(' '.join(CALLING_CODES.values()))})", 1
    )
    n_fixed = when(calling_code == "", 3).otherwise(F.length(calling_code))
    return _digit_symbols(find_all(value, _DIALLED_DIGIT).cast("array<int>"), n_fixed)


def _format_international_phone(value: Column, digits: Column) -> Column:
    return _replace_matches(value, _DIALLED_DIGIT, digits)


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    fields = (
        _range_preserving_symbol(area, (1, 665), (667, 899)),
        _range_preserving_symbol(group, (1, 99)),
        _range_preserving_symbol(serial, (1, 9999)),
    )
    return _null_if_incomplete(array(*fields))


def _format_ssn(_: Column, numbers: Column) -> Column:
    return format_string("%03d-%02d-%04d", numbers[0], numbers[1], numbers[2])


def _parse_ipv4(value: Column) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    return _null_if_incomplete(
        transform(
            octets,
            lambda octet: _range_preserving_symbol(octet, (0, 9), (10, 99), (100, 255)),
        )
    )


def _format_ipv4(value: Column, octets: Column) -> Column:
    padded = zip_with(
        split(value, r"\."),
        octets,
        lambda old, new: lpad(new.cast("string"), F.length(old), "0"),
    )
    return array_join(padded, ".")


def _strip_tld(email: Column) -> Column:
    return regexp_replace(email, r"[^.]+$", "")


def _parse_email(value: Column) -> Column:
    ranges = (ord("0"), ord("9")), (ord("a"), ord("z"))
    characters = find_all(_strip_tld(value), _ALPHANUMERIC)
    return transform(
        characters,
        lambda character: _range_preserving_symbol(F.ascii(lower(character)), *ranges),
    )


def _format_email(value: Column, codes: Column) -> Column:
    def match_case(original: Column, code: Column) -> Column:
        return when(original.between("A", "Z"), upper(char(code))).otherwise(char(code))

    without_tld = _strip_tld(value)
    characters = zip_with(find_all(without_tld, _ALPHANUMERIC), codes, match_case)
    return concat(
        _replace_matches(without_tld, _ALPHANUMERIC, characters),
        substring_index(value, ".", -1),
    )


def _grouped_days() -> Column:
    return split(
        lit(" ".join(str(day) for group in _DAY_GROUPS for day in group)), " "
    ).cast("array<int>")


def _date_field_order(date: Column) -> Column:
    """Infer the order of year, month and day. Ambiguous dates with slashes or hyphens are treated as month-first."""
    month_first = date.rlike("^(?:[A-Z]|(?:0?[1-9]|1[0-2])[/-])")
    return (
        when(date.rlike("^[0-9]{4}"), "ymd").when(month_first, "mdy").otherwise("dmy")
    )


def _parse_date(value: Column) -> Column:
    """Parse a date into symbols for its year and its index in ``_grouped_days``. Leap days use ``year / 4`` instead."""

    def parse_field(field_code: Column) -> Column:
        field = element_at(
            find_all(value, _DATE_FIELD), instr(_date_field_order(value), field_code)
        )
        return coalesce(
            field.try_cast("int"),
            find_in_set(field.substr(1, 3), lit(",".join(_SHORT_MONTHS))),
        )

    def build_symbols(year: Column, day_index: Column) -> Column:
        leap_year = when(
            year % 4 == 0,
            _range_preserving_symbol(year / 4, (FIRST_YEAR // 4 + 1, LAST_YEAR // 4)),
        )
        year = when(day_index == _LEAP_DAY_INDEX, leap_year).otherwise(
            _range_preserving_symbol(year, (FIRST_YEAR, LAST_YEAR))
        )
        return _null_if_incomplete(
            array(year, _range_preserving_symbol(day_index, *_DAY_RANGES))
        )

    def fields_to_symbols(fields: Column) -> Column:
        day_index = array_position(_grouped_days(), 100 * fields[1] + fields[2])
        return let(day_index, lambda index: build_symbols(fields[0], index))

    return let(transform(lit(list("ymd")), parse_field), fields_to_symbols)


def _format_date(value: Column, numbers: Column) -> Column:
    year = when(numbers[1] == _LEAP_DAY_INDEX, 4 * numbers[0]).otherwise(numbers[0])
    month_and_day = element_at(_grouped_days(), numbers[1])
    month = (month_and_day / 100).cast("int")
    day = month_and_day % 100

    def format_field(original: Column, field_code: Column) -> Column:
        number = (
            when(field_code == "y", year)
            .when(field_code == "m", month)
            .otherwise(day)
            .cast("string")
        )
        month_name = when(original.isin(MONTHS), lit(MONTHS)).otherwise(
            lit(_SHORT_MONTHS)
        )[month - 1]
        return when(
            original.rlike(_DIGIT), lpad(number, F.length(original), "0")
        ).otherwise(month_name)

    fields = zip_with(
        find_all(value, _DATE_FIELD),
        find_all(_date_field_order(value), "."),
        format_field,
    )
    return _replace_matches(value, _DATE_FIELD, fields)


def _date_regex() -> str:
    year = "[0-9]{4}"
    number = "[0-9]{1,2}"
    month_name = _regex_alternation(" ".join(MONTHS + _SHORT_MONTHS))
    patterns = (
        f"{year}-{number}-{number}",
        f"{year}/{number}/{number}",
        f"{number}/{number}/{year}",
        f"{number}-{number}-{year}",
        rf"{number}\.{number}\.{year}",
        f"{number} {month_name} {year}",
        f"{month_name} {number},? {year}",
    )
    return "|".join(patterns)


def _iban_regex() -> str:
    """Build the IBAN regex, using per-country lengths so a trailing uppercase word is not matched as the last group."""
    patterns = (
        f"{_regex_alternation(countries)}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join(patterns)})"


def _international_phone_regex() -> str:
    """Build a phone regex that stops at the digit group completing the number, so trailing numbers are not matched."""
    digit = r"(?:(?: ?\(0\))?\)?[ .-]?\(?[0-9])"
    patterns = (
        f"{_regex_alternation(codes)}{digit}{{{length}}}"
        for length, codes in CALLING_CODES.items()
    )
    return rf"\+(?:{'|'.join(patterns)}|[2-9]{digit}{{7,10}})[0-9]{{0,4}}"


EMAIL_FORMAT = PiiFormat(
    "email",
    r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@(?:[\p{L}0-9-]++\.){1,126}(?:[A-Za-z]{2,}+|\p{L}{2,}+)",
    _parse_email,
    _format_email,
)
NUMBER_FORMATS = (
    PiiFormat("iban", _iban_regex(), _parse_iban, _format_iban),
    PiiFormat(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _parse_card,
        _format_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1(?:[ .-]?[0-9]){10}",
        _parse_nanp_phone,
        _format_nanp_phone,
    ),
    PiiFormat(
        "phone",
        _international_phone_regex(),
        _parse_international_phone,
        _format_international_phone,
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _parse_ssn, _format_ssn),
    PiiFormat("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _parse_ipv4, _format_ipv4),
    PiiFormat("date", _date_regex(), _parse_date, _format_date),
)


def _build_candidate_regex(
    number_formats: Sequence[PiiFormat],
) -> tuple[str, list[PiiFormat]]:
    """Return a lookahead regex that captures each candidate in group 1, along with the formats it covers."""
    number_regex = "|".join(fmt.regex for fmt in number_formats) or "(?!)"
    return (
        f"(?=({EMAIL_FORMAT.regex}|{_START_BOUNDARY}(?:{number_regex}){_END_BOUNDARY}))",
        [EMAIL_FORMAT, *number_formats],
    )


def _may_contain_pii(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _parse_match(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Parse a match into a ``(format, kind, symbols)`` struct using the first format that validates, else null."""

    def try_parse(format_index: int, fmt: PiiFormat) -> Column:
        def to_struct(symbols: Column) -> Column:
            fields = (
                lit(format_index).alias("format"),
                lit(fmt.kind).alias("kind"),
                symbols.alias("symbols"),
            )
            return when(symbols.isNotNull(), struct(*fields))

        return when(
            value.rlike(f"^(?:{fmt.regex})$"), let(fmt.symbols(value), to_struct)
        )

    return coalesce(
        *(try_parse(format_index, fmt) for format_index, fmt in enumerate(formats))
    )


def _resolve_overlaps(candidates: Column) -> Column:
    """Return each candidate's length if it is selected, otherwise the negated remaining length of the last match."""

    def select_candidate(acc: Column, candidate: Column) -> Column:
        is_selected = (acc["covered"] == 0) & candidate["read"].isNotNull()
        signed_length = when(is_selected, F.length(candidate["value"])).otherwise(
            -acc["covered"]
        )
        covered = greatest(F.abs(signed_length) - F.length(candidate["piece"]), lit(0))
        return struct(
            covered.alias("covered"),
            concat_ws(",", acc["cuts"], signed_length).alias("cuts"),
        )

    initial_state = struct(
        lit(0).alias("covered"), lit(None).cast("string").alias("cuts")
    )
    return split(
        aggregate(candidates, initial_state, select_candidate)["cuts"], ","
    ).cast("array<int>")


def _split_segments(text: Column, regex: str, formats: Sequence[PiiFormat]) -> Column:
    """Split the space-prefixed text into ``(value, read, rest)`` structs. Ignore ``value`` where ``read`` is null."""

    def build_candidate(value: Column, piece: Column) -> Column:
        return struct(
            value.alias("value"),
            _parse_match(value, formats).alias("read"),
            piece.alias("piece"),
        )

    def build_segment(candidate: Column, signed_length: Column) -> Column:
        parsed = when(signed_length > 0, candidate["read"])
        rest = substr(candidate["piece"], F.abs(signed_length) + 1)
        return struct(
            candidate["value"].alias("value"), parsed.alias("read"), rest.alias("rest")
        )

    # Prepend a space so the split always yields an element before the first candidate.
    padded = concat(lit(" "), text)
    candidates = zip_with(
        array_prepend(find_all(padded, regex, 1), ""),
        split(padded, regex),
        build_candidate,
    )
    return let(
        candidates,
        lambda items: zip_with(items, _resolve_overlaps(items), build_segment),
    )


def _replace_pii(
    docs: DataFrame, key: str, number_formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    (regex, formats), text = _build_candidate_regex(number_formats), col("text")
    key_column = "_" * (1 + max(map(len, docs.columns)))

    def rewrite_segment(segment: Column) -> Column:
        value, parsed = segment["value"], segment["read"]

        def format_value(numbers: Column) -> Column:
            return coalesce(
                *(
                    when(parsed["format"] == i, fmt.write(value, numbers))
                    for i, fmt in enumerate(formats)
                )
            )

        permuted = permute(parsed["symbols"], col(key_column), parsed["kind"], inverse)
        return concat_ws(
            "", when(parsed.isNotNull(), let(permuted, format_value)), segment["rest"]
        )

    rewritten = substr(
        array_join(
            transform(_split_segments(text, regex, formats), rewrite_segment), ""
        ),
        lit(2),
    )
    docs_with_key = docs.withColumn(
        key_column, create_local_df(docs.sparkSession, [(key,)], "key string").scalar()
    )
    return docs_with_key.withColumn(
        "text", when(_may_contain_pii(text), rewritten).otherwise(text)
    ).drop(key_column)


def detect_pii_kinds(
    text: Column, number_formats: Sequence[PiiFormat] = NUMBER_FORMATS
) -> Column:
    """Return the PII kind of each value ``pseudonymize`` would replace, in order. Null text yields an empty array."""
    kinds = _split_segments(text, *_build_candidate_regex(number_formats))["read"][
        "kind"
    ]
    return when(_may_contain_pii(text), array_compact(kinds)).otherwise(array())


def pseudonymize(
    docs: DataFrame, key: str, number_formats: Sequence[PiiFormat] = NUMBER_FORMATS
) -> DataFrame:
    """Replace email addresses, valid numeric identifiers and valid dates throughout ``text`` with pseudonyms.

    Supported identifiers are IBANs, card numbers, phone numbers, SSNs and IPv4 addresses. Dates must fall between 1900
    and 2099 and use a numeric or English month. Pseudonyms preserve the layout, a card's first digit, country codes,
    IBAN letters, whether a month or day has two digits, whether a day is after the 12th or a leap day, and an email
    address's TLD and non-ASCII letters. Matches that fail validation are left unchanged. If four digits preceding a
    space-separated card number pass the Luhn check together with its leading groups, that match is replaced instead.

    Only month names can change the text length. Null and empty texts are unchanged, duplicate rows are preserved,
    empty input yields empty output, and all other columns pass through regardless of their names.
    """
    return _replace_pii(docs, key, number_formats, inverse=False)


def reidentify(
    docs: DataFrame, key: str, number_formats: Sequence[PiiFormat] = NUMBER_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key and formats. An abbreviated month mapped to May is restored in full."""
    return _replace_pii(docs, key, number_formats, inverse=True)
