"""Tests for column functions on hand-written values. The malformed markup and JSON are synthetic."""

import hashlib
from datetime import date
from decimal import Decimal
from html import unescape
from html.entities import html5

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import get, lit, split, transform

from payglass.functions import addresses, calendar, dates, html, money, text
from payglass.functions.fingerprints import fingerprint, fingerprint_of
from payglass.functions.json import is_json, parse_json_array
from tests.plain.basics import unaccented
from tests.support import parse_utc, evaluate_expression


def assert_expression_results(spark, expression, cases, input_type="string"):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, list(cases), input_type))
        )
        == cases
    )


def test_amount_parsing(spark):
    invalid = [
        "1.234,50",
        "2.750",
        "NaN",
        "1e3",
        "1,234",
        ",5",
        "5,",
        "+5",
        "",
        "5\n",
        "\t5",
        "٥",
        "1" * 16,
        None,
    ]
    cases = {
        "1234,50": Decimal("1234.50"),
        " -7,5 ": Decimal("-7.50"),
        "9" * 15: Decimal("9" * 15),
    }
    assert_expression_results(spark, money.amount, cases | dict.fromkeys(invalid))
    assert_expression_results(
        spark,
        lambda cell: money.amount(cell, "."),
        {"12.30": Decimal("12.30"), "12,30": None, "12x30": None},
    )


def test_uplift_and_exclusion(spark):
    assert_expression_results(
        spark, money.uplift, {9000.0: 10000.0, -90.0: -100.0, None: None}, "double"
    )
    labels = {
        "GRAT LEI 8.213": "13",
        "ADIC FERIAS": " FER",
        "13 DECIMO TERCEIRO": "DECIMO TERCEIRO",
    }
    assert_expression_results(
        spark,
        money.excluded_by,
        labels | dict.fromkeys(["FERIAS", "Decimo Terceiro", None]),
    )
    assert_expression_results(
        spark,
        money.is_credit,
        {"V": True, "c": True, "d": False, "V ": None, None: None},
    )


def test_month_parsing(spark):
    invalid = [
        "13/2022",
        "00/2022",
        "1/2022",
        "01/1899",
        "01/2100",
        "2023-01",
        "01/2022\n",
        None,
    ]
    assert_expression_results(
        spark,
        dates.slashed_month,
        {"01/1900": date(1900, 1, 1), "12/2099": date(2099, 12, 1)}
        | dict.fromkeys(invalid),
    )
    names = {
        "MARÇO": date(2024, 3, 1),
        "marco": date(2024, 3, 1),
        "Mar": None,
        "maio,junho": None,
        "": None,
    }
    assert_expression_results(
        spark, lambda name: dates.parse_named_month(lit("2024"), name), names
    )
    numbers = {
        "2": date(2024, 2, 1),
        "02": date(2024, 2, 1),
        "0": None,
        "13": None,
        "2-3": None,
    }
    assert_expression_results(
        spark, lambda number: dates.parse_month(lit("2024"), number), numbers
    )


def test_date_arithmetic_uses_utc(spark):
    timestamp = parse_utc("2024-03-01T00:45")
    assert_expression_results(
        spark,
        dates.utc_day,
        {
            timestamp: date(2024, 3, 1),
            parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
        },
        "timestamp",
    )
    assert_expression_results(
        spark, dates.utc_hour, {timestamp: parse_utc("2024-03-01")}, "timestamp"
    )
    ages = {
        parse_utc("2024-02-12T01:00"): 31,
        parse_utc("2024-02-12"): 32,
        parse_utc("2024-03-15T00:00:01"): -1,
    }
    assert_expression_results(
        spark,
        lambda since: dates.elapsed_days(since, parse_utc("2024-03-15")),
        ages,
        "timestamp",
    )


def test_accent_removal_matches_canonical_decomposition(spark):
    samples = [
        "".join(map(chr, range(start, start + 0x100)))
        for start in (0xA0, 0x1A0, 0x380, 0x1E00)
    ] + ["ão"]
    assert evaluate_expression(spark, text.without_accents, samples) == list(
        map(unaccented, samples)
    )
    assert_expression_results(
        spark,
        text.name_key,
        {"  joão\t da Silva ": "JOAO DA SILVA", " ": "", None: None},
    )


def test_email_validation_and_portal_matching(spark):
    invalid = ["ana@x.br", "a.b.c@x.br", "a.b", "a.b@x@y", "", None]
    assert_expression_results(
        spark,
        addresses.is_valid,
        dict.fromkeys(["a.b@x.y.z", ".@", " a.b@x\n"], True)
        | dict.fromkeys(invalid, False),
    )
    portals = ["gov.br", "al.es.gov.br", "es.gov.br"]
    matched = {
        "a.b@AL.es.gov.br": "al.es.gov.br",
        "a@b@sal.es.gov.br": "es.gov.br",
        "@rj.gov.br": "gov.br",
    }
    unmatched = dict.fromkeys(
        ["a.b@xgov.br", "a.b@govxbr", "a.b@gov.br ", "a.b@gov.br\n", "gov.br", None]
    )
    assert_expression_results(
        spark,
        lambda email: addresses.match_portal(addresses.extract_host(email), portals),
        matched | unmatched,
    )
    assert_expression_results(
        spark,
        lambda host: addresses.match_portal(host, []),
        {"gov.br.": None, "": None},
    )


@given(
    st.lists(
        st.lists(st.text("aB2_/ É\n", max_size=5), max_size=3), min_size=10, max_size=30
    )
)
def test_fingerprint_ignores_order_and_matches_python_implementation(spark, id_lists):
    reordered = [[*reversed(ids), None] for ids in id_lists]
    assert evaluate_expression(spark, fingerprint, reordered, "array<string>") == list(
        map(fingerprint_of, id_lists)
    )
    assert fingerprint_of(["b2", "A1"]) == hashlib.sha256(b"a_1_b_2").hexdigest()


def test_json_validation_checks_entire_document(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
        '{"a":[1',
        "",
        None,
    ]
    assert_expression_results(
        spark,
        is_json,
        dict.fromkeys([' {"a": [1, {}]}\n', "[]", "null"], True)
        | dict.fromkeys(malformed, False),
    )
    mixed_array = '[{"n": 1.5}, 7, {"n": "2"}, null, {"n": {"n": 1}, "x": 1}, {"n": 3}]'
    assert_expression_results(
        spark,
        lambda body: parse_json_array(body, "n double").n,
        {mixed_array: [1.5, None, None, None, None, 3.0], '{"n":1}': None},
    )


def test_html_attribute_extraction(spark):
    cases = {
        "<a data-title='x' TITLE = \"a>b\">": "a>b",
        "<a href=\"title='x'\" title='it&apos;s &amp;lt; &#231;&#xE3;o'>": "it's &lt; ção",
        "<a\ntitle=plain href=x>": "plain",
        '<a title href="x">': "",
        '<a title="" title="second">': "",
        '<a href="x"><b title="inner">': None,
        '<a titles="x">': None,
    }
    assert_expression_results(
        spark, lambda element: html.get_attribute(element, "title"), cases
    )


def test_html_element_and_text_extraction(spark):
    cases = {
        "<A href=x> One <b>&lt;1&gt;</b>\n</A ><abbr>no</abbr><a></a>": ["One <1>", ""],
        "<!-- <a>no</a> --><script>'<a>no</a>'</script><a>y<!-- no -->es</a>": ["yes"],
        '<input value="<a>no</a>"><a title="</a>">yes</a>': ["yes"],
        "<a>unclosed <a>2 < 3": ["unclosed", "2 < 3"],
        f'<input value="{"x" * 300_000}"><a {"b=c " * 30_000}>{"<i>.</i>" * 30_000}</a>': [
            "." * 30_000
        ],
        None: None,
    }
    assert_expression_results(
        spark,
        lambda page: transform(
            html.extract_elements(html.strip_non_content(page), "a"), html.text_of
        ),
        cases,
    )


def test_first_within_class_matches_only_descendants(spark):
    cases = {
        '<div class="x hit"><div>t</div><cite>a</cite><cite>b</cite></div>': ["a"],
        '<div class="hit"><div>t</div></div><div><div><cite>advert</cite></div></div>': [],
        '<div class="hits"><cite>a</cite></div><P CLASS=hit><CITE>b</CITE></P><p id="hit"><cite>c</cite></p>': [
            "b"
        ],
    }
    assert_expression_results(
        spark,
        lambda page: transform(
            html.first_within_class(page, "hit", "cite"), html.text_of
        ),
        cases,
    )


def test_base64_decoding(spark):
    valid = dict.fromkeys(["w6dhbw==", "w6dhbw", " w6d\r\nhbw=\n="], "çao")
    assert_expression_results(
        spark,
        calendar.from_base64,
        valid | dict.fromkeys(["w6dh*w==", "w6dhb", "/w==", "QQ==QQ==", None]),
    )


def test_icalendar_timestamp_parsing(spark):
    cases = {
        "20240315T090000|America/Sao_Paulo": parse_utc("2024-03-15T12:00"),
        "20240315T090000Z|America/Sao_Paulo": parse_utc("2024-03-15T09:00"),
        "20240315T090000": parse_utc("2024-03-15T09:00"),
        "20240315|America/Sao_Paulo": parse_utc("2024-03-15"),
        "20231029T013000|Europe/Lisbon": parse_utc("2023-10-29T00:30"),
        "20240331T013000|Europe/Lisbon": parse_utc("2024-03-31T01:30"),
        "20240315T090000|Japan": parse_utc("2024-03-15"),
    }
    unknown_zones = [
        f"20240315T090000|{zone}"
        for zone in ("Hora Local", "Mars/Base", "+03:00", "PST", "")
    ]
    invalid_timestamps = [
        "20240230T090000",
        "20240315T240000",
        "20240315T090060",
        "20240315T0900",
        "00000101",
        "2024031x",
    ]

    def parse_case(case):
        return calendar.parse_timestamp(
            get(split(case, r"\|"), 0), get(split(case, r"\|"), 1)
        )

    assert_expression_results(
        spark, parse_case, cases | dict.fromkeys(unknown_zones + invalid_timestamps)
    )


def test_character_references_are_decoded_once(spark):
    cases = {
        "Remuneracoes-01&lowbar;2024&period;csv": "Remuneracoes-01_2024.csv",
        "&sol; &amp;sol; &amp;#47; &amp": "/ &sol; &#47; &",
        "&#150;&#x1F600;&#00065&#XFEFF;": "–😀A\ufeff",
        "&#0;&#xD800;&#99999999999999999999;": "\ufffd" * 3,
        "?a=1&copy=2&unknown; & &#; &": "?a=1&copy=2&unknown; & &#; &",
        "": "",
        None: None,
    }
    assert_expression_results(
        spark,
        html.unescape,
        cases | {f"&{name} ": f"{decoded} " for name, decoded in html5.items()},
    )


def test_named_references_in_text_use_longest_prefix_match(spark):
    samples = [
        "Remunera&ccedil&atildeo",
        "&notit; &notin; &notin",
        "?a&copy=1",
        "&amp;amp &ampamp;",
        "&no; &",
    ]
    samples += [f"&{name}x &{name.rstrip(';')}x;" for name in html5]
    assert_expression_results(
        spark,
        html.text_of,
        {f"<a>[{sample}]</a>": unescape(f"[{sample}]") for sample in samples},
    )
    assert_expression_results(
        spark,
        lambda anchor: html.get_attribute(anchor, "href"),
        {"<a href='?a&copy=1&regx'>": "?a&copy=1&regx"},
    )
