"""Pseudonymisation tests. All PII and keys in this file are synthetic."""

import datetime as dt
import ipaddress
import random
import re
import unicodedata
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratebook.llm.feistel import permute
from ratebook.llm.pseudonyms import REDACTION_SETTING, pseudonymise, reidentify
from ratebook.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymised_texts
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.plan_text import get_formatted_plan

KEY = "a key for tests"

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111\u00a01111\u00a01111\u00a01111": "card",
    "3782-822463-10005": "card",
    "3056 930902 5904": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "192.0.2.17": "ip_address",
    "219-09-9999": "social_security_number",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "February 29, 2020": "date",
    "29 February 2020": "date",
    "_x1@example.org": "email",
    "José.Ruiz7@mail.example.com": "email",
}
NON_PII = (
    "4111111111111112 GB83WEST12345698765432 192.0.2.256 1.2.3.4.5 666-09-9999 2021-02-29"
    " 1899-12-31 3.4111111111111111 x4111111111111111 13/13/2020 version 2.0 at 12:30 @home"
)


def luhn(digits: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def shape(value: str) -> str:
    return re.sub("[a-zà-þ]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def reference_feistel_network(kind: str, digits: list[int], radix: int) -> list[int]:
    def digest(*parts) -> str:
        return sha256("|".join(map(str, parts)).encode()).hexdigest()

    for rnd in range(10):
        seed = digest(
            f"secret:{digest(KEY)}", kind, rnd, len(digits), *digits[1 - rnd % 2 :: 2]
        )
        for i in range(rnd % 2, len(digits), 2):
            digits[i] = (digits[i] + int(digest(seed, i)[:15], 16)) % radix
    return digits


def plain_cards(groups: list[str]) -> str:
    """Pseudonymise card numbers by brute force, checking every window of four digit groups."""
    starts = range(len(groups) - 3)
    valid = [i for i in starts if not luhn("".join(groups[i : i + 4]))]
    valid = [i for i in valid if not 1800 <= int(groups[i]) < 2200]
    known_issuer = {
        i for i in valid if 2200 <= int(groups[i]) < 2800 or groups[i][0] in "3456"
    }
    groups, last_end = list(groups), 0
    for i in valid:
        if i >= last_end and (
            i in known_issuer or known_issuer.isdisjoint(range(i, i + 4))
        ):
            digits = list(map(int, "".join(groups[i : i + 4])))
            body = "".join(
                map(
                    str,
                    digits[:2] + reference_feistel_network("card", digits[2:-1], 10),
                )
            )
            groups[i : i + 4] = re.findall("....", f"{body}{-luhn(body + '0') % 10}")
            last_end = i + 4
    return " ".join(groups)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict:
    df = pseudonymise(
        documents(spark, enumerate(f"See ({value})." for value in VALID_IDENTIFIERS)),
        KEY,
    )
    return dict(zip(VALID_IDENTIFIERS, df.collect()))


def test_feistel_network_is_an_invertible_permutation(spark):
    radices, key = F.lit([7, 10, 12]), F.lit(KEY)
    numbers = spark.range(840).selectExpr(
        "array(id % 7, id div 7 % 10, id div 70) AS digits"
    )
    rows = numbers.withColumn("permuted", permute(F.col("digits"), radices, key))
    restored = permute(F.col("permuted"), radices, key, inverse=True)
    rows = rows.withColumn("restored", restored).collect()
    assert sorted(row.permuted for row in rows) == sorted(row.digits for row in rows)
    assert all(row.restored == row.digits for row in rows)
    assert sum(row.permuted[1] == row.digits[1] for row in rows) < 0.15 * len(rows)


@pytest.mark.parametrize("value", VALID_IDENTIFIERS)
def test_pseudonym_preserves_format(pseudonyms, value):
    ((kind, pseudonym),) = pseudonyms[value].replacements
    assert (kind, pseudonyms[value].text) == (
        VALID_IDENTIFIERS[value],
        f"See ({pseudonym}).",
    )
    assert pseudonym != value
    if kind == "ip_address":
        ipaddress.IPv4Address(pseudonym)
    elif "February" not in value:
        assert shape(pseudonym) == shape(value)
    if kind == "iban":
        rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def lookup(value):
        return pseudonyms[value].replacements[0].pseudonym

    assert lookup("4111 1111 1111 1111").replace(" ", "") == lookup("4111111111111111")
    assert re.sub(r"\D", "", lookup("+1 (017) 555-0113")) == "1" + lookup(
        "017-555-0113"
    ).replace("-", "")
    formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    dates = [value for value, kind in VALID_IDENTIFIERS.items() if kind == "date"]
    parsed_dates = {
        dt.datetime.strptime(lookup(date), fmt) for date, fmt in zip(dates, formats)
    }
    assert len(parsed_dates) == 1


def test_pseudonyms_are_valid_distinct_and_reversible(spark):
    rng = random.Random(1)

    def make_record() -> str:
        body = str(rng.randrange(10**14, 10**15))
        day = dt.date(1900, 1, 1) + dt.timedelta(
            rng.choice([0, 73048, rng.randrange(73049)])
        )
        area = rng.choice([1, 665, 667, 899])
        card = f"{body}{-luhn(body + '0') % 10}"
        address = ipaddress.IPv4Address(rng.getrandbits(32))
        return f"{card} {day} {area:03}-{rng.randrange(1, 100):02}-0001 +1 (555) 555-0100 {address}"

    rows = [(doc_id, make_record()) for doc_id in range(300)]
    replaced = pseudonymise(documents(spark, rows), KEY).collect()
    assert all(len(row.replacements) == 5 for row in replaced)
    cards = [row.replacements[0].pseudonym for row in replaced]
    assert len(set(cards)) == 300 and not any(map(luhn, cards))
    assert len({row.replacements[3].pseudonym for row in replaced}) == 1
    assert reidentify(documents(spark, replaced), KEY).collect() == rows


def test_day_first_dates_stay_unambiguous_and_iban_excludes_trailing_digits(spark):
    rows = [(day, f"{day}/01/1990 BE68 5390 0754 7034 1234") for day in range(13, 32)]
    replaced = pseudonymise(documents(spark, rows), KEY).collect()
    assert all(
        len(row.replacements) == 2 and int(row.text[:2]) > 12 for row in replaced
    )
    assert reidentify(documents(spark, replaced), KEY).collect() == rows


def test_pseudonyms_are_independent_of_surrounding_text(spark, pseudonyms):
    cases = [
        ("paid in 2024 {}", "4111 1111 1111 1111"),
        *(
            (f"{number} {{}} 2024", "4111 1111 1111 1111")
            for number in range(1995, 2030)
        ),
        *(
            (f"PIN {number} {{}}", "4111 1111 1111 1111")
            for number in range(7000, 7020)
        ),
        ("卡号{}。", "4111111111111111"),
        ("\U0001f4b3\U0001f4b3{}\U0001f4b3 card_{}.pdf", "4111111111111111"),
        ("{}T10:00:00Z, born{}", "2020-02-29"),
        ("{} 24 hours, {} 7 days, tel{}x12", "+44 20 7946 0958"),
        ("{} {}", "+1 (017) 555-0113"),
        ("请联系{}获取帮助", "José.Ruiz7@mail.example.com"),
    ]
    rows = [(n, fmt.replace("{}", value)) for n, (fmt, value) in enumerate(cases)]
    replaced = pseudonymise(documents(spark, rows), KEY).collect()
    expected = {
        value: row.replacements[0].pseudonym for value, row in pseudonyms.items()
    }
    assert [row.text for row in replaced] == [
        fmt.replace("{}", expected[v]) for fmt, v in cases
    ]
    assert reidentify(documents(spark, replaced), KEY).collect() == rows


def test_short_date_formats_map_to_same_date(spark, pseudonyms):
    formats = [
        "%Y/%m/%d",
        "%-d.%-m.%Y",
        "%-m/%-d/%Y",
        "%b %-d, %Y",
        "%-d %b %Y",
        "3.%Y-%m-%d",
    ]
    expected = dt.date.fromisoformat(pseudonyms["2020-02-29"].replacements[0].pseudonym)
    docs = documents(spark, enumerate(map(dt.date(2020, 2, 29).strftime, formats)))
    assert [row.text for row in pseudonymise(docs, KEY).collect()] == [
        *map(expected.strftime, formats)
    ]


def test_hyphenated_log_and_cjk_date_formats_map_to_same_date(spark, pseudonyms):
    formats = ["%d-%m-%Y", "%d-%b-%Y", "[%d/%b/%Y:13:55:36]", "生于%Y年%-m月%-d日10时"]
    expected = dt.date.fromisoformat(pseudonyms["2020-02-29"].replacements[0].pseudonym)
    rows = list(enumerate([*map(dt.date(2020, 2, 29).strftime, formats), "02-29-2020"]))
    replaced = pseudonymise(documents(spark, rows), KEY).collect()
    assert [row.text for row in replaced[:-1]] == [*map(expected.strftime, formats)]
    assert replaced[-1].replacements and int(replaced[-1].text[3:5]) > 12
    assert reidentify(documents(spark, replaced), KEY).collect() == rows


def test_ipv6_pseudonyms_match_reference_in_any_notation(spark):
    compressed = [
        "2001:db8::1",
        "2001:db8::",
        "2001:db8:1:2:3:4:5:ffff",
        "3fff:a:b::c:d",
    ]
    addresses = [*compressed, "2001:0DB8:0000:0000:0000:0000:0000:0001"]
    rows = list(enumerate(f"from [{address}]:443." for address in addresses))
    rows.append((9, "std::add ::1 fe80::1 2020:10:10 2001:1:2:3:4::5:6:7"))
    replaced = pseudonymise(documents(spark, rows), KEY).collect()
    for address, row in zip(addresses, replaced):
        prefix, *groups = ipaddress.IPv6Address(address).exploded.split(":")
        groups = reference_feistel_network(
            "ipv6_address", [int(group, 16) for group in groups], 1 << 16
        )
        assert (
            row.text == f"from [{':'.join([prefix, *map('{:x}'.format, groups)])}]:443."
        )
    restored = reidentify(documents(spark, replaced), KEY).collect()
    assert (
        restored == [*rows[:4], (4, rows[0][1]), rows[5]]
        and not replaced[-1].replacements
    )


def test_international_phone_matches_exclude_trailing_text(spark):
    numbers = [
        "+33 1 23 45 67 89",
        "+49 30 1234567",
        "+41 44 668 18 00",
        "+998 71 1234567",
    ]
    suffixes = ["", " 24 hours", " 7 days", " 10:30"]
    texts = [number + suffix for number in numbers for suffix in suffixes]
    texts += ["+33 (0)1 23 45 67 89", "+33123456789"]
    replaced = [
        row.text
        for row in pseudonymise(documents(spark, enumerate(texts)), KEY).collect()
    ]
    baseline = replaced[: -2 : len(suffixes)]
    assert all(new[-7:] != old[-7:] for new, old in zip(baseline, numbers, strict=True))
    assert replaced[:-2] == [
        number + suffix for number in baseline for suffix in suffixes
    ]
    assert {re.sub(r"\(0\)| ", "", text) for text in replaced[-2:]} == {
        baseline[0].replace(" ", "")
    }


def test_overlapping_card_candidates_match_brute_force(spark):
    rng = random.Random(2)
    lines = [
        [str(rng.randrange(1000, 10_000)) for _ in range(n)] for n in (*range(40), 1500)
    ]
    docs = documents(spark, enumerate(map(" ".join, lines)))
    assert [row.text for row in pseudonymise(docs, KEY).collect()] == list(
        map(plain_cards, lines)
    )


def test_unicode_emails_are_pseudonymised_and_restored(spark):
    addresses = [
        "иван.петров@пример.рф",
        "Δοκιμή@παράδειγμα.ελ",
        "张三丰@例子.中国",
        "やまだタロウ@れい.jp",
        "मोहन@उदाहरण.भारत",
        "مستخدم@مثال.مصر",
        "Łukasz.Żółć@example.pl",
        "\U00020000\U00020001@example.org",
    ]
    rows = list(enumerate(addresses))
    replaced = pseudonymise(documents(spark, rows), KEY).collect()
    for address, row in zip(addresses, replaced):
        assert row.replacements == [("email", row.text)]
        assert all(
            old != new for old, new in zip(address.split("@"), row.text.split("@"))
        )
        assert list(map(unicodedata.category, row.text)) == list(
            map(unicodedata.category, address)
        )
    assert reidentify(documents(spark, replaced), KEY).collect() == rows


def test_plan_redacts_secret_and_preserves_existing_redaction_pattern(spark, configure):
    configure({REDACTION_SETTING: "hidden-word"})
    replaced = pseudonymise(documents(spark, [(1, "a")]), KEY).withColumn(
        "x", F.lit("hidden-word")
    )
    assert not re.search(
        f"{sha256(KEY.encode()).hexdigest()[:16]}|hidden-word",
        get_formatted_plan(replaced),
    )


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    rows = EDGE_CASE_ROWS + [
        (1, NON_PII),
        (2, "7" * 100_000),
        (3, "a.b-" * 20_000 + "@"),
    ]
    replaced = pseudonymise(documents(spark, rows), KEY)
    assert replaced.collect() == [(doc_id, text, []) for doc_id, text in rows]
    assert pseudonymise(documents(spark, []), KEY).collect() == []
    assert not re.search("Python|Pandas|InArrow|Exchange", get_formatted_plan(replaced))


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), "")


def test_sample_pii_is_pseudonymised_with_configured_key(
    spark, small_source, configure
):
    pii_regex = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|(?:\d{1,3}\.){3}\d{1,3}"
    )
    table = pq.read_table(small_source / "documents.parquet").to_pydict()
    originals = dict(zip(table["doc_id"], table["text"]))
    example_key_texts = dict(
        pseudonymised_texts(spark, small_source).select("doc_id", "text").collect()
    )
    configure({PSEUDONYM_KEY_SETTING: KEY})
    rows = pseudonymised_texts(spark, small_source).collect()
    assert any(row.n_replaced for row in rows)
    for row in rows:
        assert not any(
            value in row.text for value in pii_regex.findall(originals[row.doc_id])
        )
        assert (row.text == originals[row.doc_id]) == (row.n_replaced == 0)
        assert (row.text == example_key_texts[row.doc_id]) == (row.n_replaced == 0)
