"""Tests that pseudonyms are format-preserving, valid, consistent and reversible. All PII here is synthetic."""

import hashlib
import re
from datetime import date, datetime, timedelta

import pytest
import xxhash
from pyspark.sql.functions import array, col, expr, lit

from starcast.llm import corpus, jobs
from starcast.llm.feistel import permute, symbol
from starcast.llm.pii import MONTHS, detect_pii_kinds, pseudonymize, reidentify
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.made_up import make_documents_df, generate_text

KEY = "test key"
PII_VALUES = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "3782-822463-10005",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
    "+1 (415) 555-0134",
    "415.555.0134",
    "+14155550134",
    "+44 20 7946 0958",
    "078-05-1120",
    "192.0.2.41",
    "010.001.200.009",
    "Jo.Doe+7@mail3.example.com",
    "1984-02-29",
    "29.02.1984",
    "02/29/1984",
    "1984/02/29",
]


def rewrite_texts(spark, texts, key=KEY, operator=pseudonymize):
    return [
        text
        for (text,) in collect_tuples(
            operator(make_documents_df(spark, texts), key).select("text")
        )
    ]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_VALUES, rewrite_texts(spark, PII_VALUES)))


def test_feistel_network_is_an_invertible_permutation(spark):
    def to_symbols(values):
        return array(
            symbol(values[0], 0, 6), symbol(values[1], 10, 19), symbol(values[2], 1, 3)
        )

    domain_df = spark.range(210).select(
        expr("cast(array(id % 7, 10 + id % 10, 1 + id % 3) AS array<int>) AS plain")
    )
    encrypted = domain_df.withColumn(
        "hidden", permute(to_symbols(col("plain")), KEY, lit("t"))
    )
    round_trip_df = encrypted.withColumn(
        "back", permute(to_symbols(col("hidden")), KEY, lit("t"), inverse=True)
    )
    plaintext, encrypted, decrypted = zip(*collect_tuples(round_trip_df))
    assert sorted(encrypted) == sorted(plaintext) and decrypted == plaintext
    assert sum(a == b for a, b in zip(plaintext, encrypted)) < 6


def reference_feistel(digits, tweak):
    """Apply the Feistel network to a sequence of digits, leaving the first digit unchanged."""
    digits = list(digits)
    for round_number in range(1, 11):
        message = ":".join(
            map(
                str,
                [KEY, tweak, round_number, len(digits), *digits[round_number % 2 :: 2]],
            )
        )
        seed = xxhash.xxh64_intdigest(
            hashlib.sha384(message.encode()).hexdigest().encode(), 42
        )
        for position in range(1 + round_number % 2, len(digits), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(position.to_bytes(4, "little"), seed), signed=True
            )
            digits[position] = (digits[position] + shift) % 10
    return "".join(map(str, digits))


def plain_cards(text):
    """Scan every position from left to right and pseudonymize each Luhn-valid card number."""
    position = 0
    while match := re.compile(r"\b\d{4}( \d{4}){3}\b").search(text, position):
        position = match.start() + 1
        if passes_luhn(match[0]):
            payload = reference_feistel(map(int, extract_digits(match[0])[:-1]), "card")
            card = next(
                payload + check_digit
                for check_digit in "0123456789"
                if passes_luhn(payload + check_digit)
            )
            text = (
                text[: match.start()]
                + " ".join(re.findall("....", card))
                + text[match.end() :]
            )
            position = match.end()
    return text


def test_consecutive_digit_groups_match_reference_implementation(spark):
    texts = [
        " ".join(f"{(seed + 1) * group**3 * 7919 % 10_000:04}" for group in range(60))
        for seed in range(20)
    ]
    expected = list(map(plain_cards, texts))
    assert rewrite_texts(spark, texts) == expected != texts


def test_adjacent_numbers_do_not_change_pseudonym(spark, pseudonyms):
    value_by_template = {
        "order 1234 {}": "4111 1111 1111 1111",
        "{0} {0} 123": "4111 1111 1111 1111",
        "{} 24 hours": "+44 20 7946 0958",
        "{0}x12 or {0}ext. 3": "415.555.0134",
        "1981 1982 1983 {}": "1984-02-29",
    }
    texts = [template.format(value) for template, value in value_by_template.items()]
    assert rewrite_texts(spark, texts) == [
        template.format(pseudonyms[value])
        for template, value in value_by_template.items()
    ]


def test_additional_formats_are_pseudonymized_consistently_and_reversibly(
    spark, pseudonyms
):
    values = [
        "+49 (30) 1234567",
        "+49301234567",
        "+44 (0)20 7946 0958",
        "3 Feb 1984",
        "02-03-1984",
        "jo@münchen.de",
    ]
    values += ["415-555-0134x12", "+7 495 123-45-67", "+354 551 2345"]
    pseudonymized = rewrite_texts(spark, values)
    assert all(
        new != old and shape(new) == shape(old)
        for new, old in zip(pseudonymized, values)
    )
    assert (
        extract_digits(pseudonymized[0]) == extract_digits(pseudonymized[1])
        and pseudonymized[2].replace("(0)", "") == pseudonyms["+44 20 7946 0958"]
    )
    assert datetime.strptime(pseudonymized[3], "%d %b %Y") == datetime.strptime(
        pseudonymized[4], "%m-%d-%Y"
    )
    assert rewrite_texts(spark, pseudonymized, operator=reidentify) == values


def test_query_plans_do_not_leak_key(spark):
    pseudonymized_df = pseudonymize(make_documents_df(spark, PII_VALUES), KEY)
    pseudonymized_df.collect()
    assert (
        KEY
        not in get_physical_plan(pseudonymized_df)
        + pseudonymized_df._jdf.queryExecution().toString()
    )


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in PII_VALUES[:3]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_VALUES[3:5]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(int(octet) < 256 for octet in pseudonyms["192.0.2.41"].split("."))


def test_pseudonyms_are_consistent_across_formats_and_documents(spark, pseudonyms):
    assert extract_digits(pseudonyms[PII_VALUES[0]]) == extract_digits(
        pseudonyms[PII_VALUES[1]]
    )
    assert (
        len({extract_digits(pseudonyms[phone])[-10:] for phone in PII_VALUES[5:8]}) == 1
    )
    date_formats = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y/%m/%d"
    assert (
        len(
            {
                datetime.strptime(pseudonyms[day], date_format)
                for day, date_format in zip(PII_VALUES[-4:], date_formats)
            }
        )
        == 1
    )
    templates = ["😀 ({}), and {}.", f"{generate_text(1, 20_000)} {{}}!!\n{{}}"]
    texts = [
        template.format(value, PII_VALUES[0])
        for value in PII_VALUES
        for template in templates
    ]
    expected = [
        template.format(pseudonyms[value], pseudonyms[PII_VALUES[0]])
        for value in PII_VALUES
        for template in templates
    ]
    assert rewrite_texts(spark, texts) == expected


def test_pseudonyms_depend_on_key_and_are_reversible(spark, pseudonyms):
    assert not set(rewrite_texts(spark, PII_VALUES, "another key")) & set(
        pseudonyms.values()
    )
    assert rewrite_texts(spark, pseudonyms.values(), operator=reidentify) == PII_VALUES
    with pytest.raises(ValueError):
        rewrite_texts(spark, PII_VALUES, key="")


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73_049, 97), 73_048]
    ]
    pseudonymized = {date.fromisoformat(day) for day in rewrite_texts(spark, dates)}
    assert len(pseudonymized) == len(dates) and all(
        1900 <= day.year <= 2099 for day in pseudonymized
    )


def test_date_pseudonyms_are_consistent_across_formats_and_reversible(spark):
    def format_date_variants(day):
        d = day.day
        m = day.month
        y = day.year
        month_name = MONTHS[day.month - 1]
        variants = [
            str(day),
            f"{y}/{m}/{d}",
            f"{m}/{d}/{y}",
            f"{d}.{m}.{y}",
            f"{d} {month_name} {y}",
            f"{month_name} {d:02}, {y}",
        ]
        return "; ".join(variants + [f"{d}/{m:02}/{y}"] * (d > 12))

    texts = [
        format_date_variants(date(1984, 1, 1) + timedelta(offset))
        for offset in range(366)
    ]
    pseudonymized = rewrite_texts(spark, texts)
    assert pseudonymized == [
        format_date_variants(date.fromisoformat(text[:10])) for text in pseudonymized
    ]
    assert (
        len(set(pseudonymized)) == 366
        and sum(a == b for a, b in zip(texts, pseudonymized)) < 2
    )
    assert rewrite_texts(spark, pseudonymized, operator=reidentify) == texts


def test_iban_is_detected_when_followed_by_uppercase_or_digits(spark):
    iban = "BE68 5390 0754 7034"
    suffixes = ["", " EUR", " 2024", " BIC GKCCBEBB"]
    pseudonymized = rewrite_texts(spark, [iban + suffix for suffix in suffixes])
    assert pseudonymized[0] != iban and pseudonymized == [
        pseudonymized[0] + suffix for suffix in suffixes
    ]


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
def test_n_chars_is_recomputed_when_month_names_change(spark):
    texts = [*(f"born 3 May {year}" for year in range(1980, 1990)), None]
    rows = collect_tuples(
        jobs.apply_pseudonyms(make_documents_df(spark, texts)).select("text", "n_chars")
    )
    assert all(n_chars == (text and len(text)) for text, n_chars in rows)
    assert len({n_chars for _, n_chars in rows}) > 2


def test_invalid_values_are_unchanged(spark):
    invalid_values = [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-05-1120 078-00-1120",
        "192.0.2.256 1.2.3.4.5",
        "1983-02-29 1850-01-01 13/13/2001",
        "1900-02-29 2100-01-01 31 April 2001, June 0, 2001; 0/0/2001 in May 2001",
        "a4111111111111111f version 2.0. me@home 0.4111111111111111",
    ]
    assert rewrite_texts(spark, invalid_values) == invalid_values


def test_detect_pii_kinds_reports_only_valid_values(spark):
    docs = make_documents_df(
        spark,
        ["a@b.example 4111111111111112 192.0.2.41, 1984-02-29T10:00", "plain", None],
    )
    assert collect_tuples(docs.select(detect_pii_kinds(col("text")))) == [
        (["email", "ip", "date"],),
        ([],),
        ([],),
    ]


def test_job_replaces_only_pii_in_sample_data(spark, medium_data):
    session = spark.newSession()
    session.conf.set(jobs.PSEUDONYM_KEY_CONF, KEY)
    before = dict(
        collect_tuples(
            corpus.read_documents(spark, medium_data).select("doc_id", "text")
        )
    )
    after = dict(
        collect_tuples(
            jobs.pseudonymized_documents(session, medium_data).select("doc_id", "text")
        )
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    assert after != before
    for doc_id, text in before.items():
        assert pii_pattern.split(after[doc_id]) == pii_pattern.split(text)
        for value, pseudonym in zip(
            pii_pattern.findall(text), pii_pattern.findall(after[doc_id])
        ):
            assert (pseudonym == value) == (value.isdigit() and not passes_luhn(value))


def test_warns_when_key_is_missing(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        jobs.get_pseudonym_key(spark)


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    assert collect_tuples(pseudonymize(odd_docs, KEY)) == collect_tuples(odd_docs)
    assert pseudonymize(no_docs, KEY).isEmpty()
