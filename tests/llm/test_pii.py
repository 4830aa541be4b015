"""All addresses and numbers in these tests are synthetic."""

import random
import re
import time

import pyarrow as pa
import pytest

from tests.llm import corpora
from tickertone.llm import pii


def is_luhn_valid(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    """Return the PII spans found by simple backtracking regex versions of the detectors."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_spans(text):
    return [span for _, _, spans in pii._scan_texts(pa.array([text])) for span in spans]


def test_plain_spans_match_reference_regexes_on_random_input():
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "256",
        "0007",
        "1.2",
        ".3.4",
        "4111111111111111",
        "b.c",
        *".@a+- (\n🙂",
    ]
    kinds = set()
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=40))
        assert [
            span[:3] for span in detect_spans(text) if not span.disguised
        ] == reference_spans(text)
        kinds |= {kind for kind, *_ in reference_spans(text)}
    assert kinds == set(pii.KINDS)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)mail.example.com"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo AT example.com"),
        ("email", "jo @ example . com"),
        ("email", "jo&#64;example&#46;com"),
        ("email", "".join(f"&#{ord(character):03};" for character in "jo@example.com")),
        ("email", "".join(f"&#x{ord(character):X};" for character in "jo@example.com")),
        ("email", "jo&commat;example&period;com"),
        ("email", "jo%40example%2Ecom"),
        ("email", "jo_at_example_dot_com"),
        ("email", "jo-at-mail-dot-example-dot-org"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "jо@еxаmple.com"),
        ("email", "jo\u200b@exam\u00adple.com"),
        ("email", "jo at mail dot ru"),
        ("email", "jo at mail dot it"),
        ("email", "jo at example dot museum"),
        ("email", "jo at example . pl"),
        ("email", "jo AT example.online"),
        ("email", "jo&#65312;example.com"),
        ("email", "jo&#1086;e@example.com"),
        ("email", "jo&amp;#64;exam&#8203;ple.com"),
        ("email", "jo_at_example.com"),
        ("email", "jo  at  example  dot  com"),
        ("email", "jo\t[  at  ]\texample\tDOT\tco dot za"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192.0.2.seven"),
        ("card", "four" + " one" * 15),
        ("card", "4111 one-one-one-one 1111 1111"),
        ("card", "vier" + " eins" * 15),
        ("card", "𝟒𝟏𝟏𝟏–١١١١–１１１１–1111"),
        ("phone", "plus one (two zero two) five five five, zero one nine nine"),
        ("phone", "＋1 202 555 ０１９９"),
        ("phone", "%2B12025550199"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguised):
    text = f"🙂 Not\u200b this (dot) one; but: {disguised}; the end"
    detected = [
        (span.kind, text[span.start : span.end])
        for span in detect_spans(text)
        if span.disguised
    ]
    assert detected == [(kind, disguised)]
    assert pii.Span(kind, 0, len(disguised), True) in detect_spans(disguised)


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot com years.",
        "She stared at each dot in turn, and then at polka dot dresses.",
        "we met at noon . it was late , at best . however , we left at once . then we slept",
        "Polka-dot-print curtains are 40% off on stay-at-home.example &#8212; really&#1;&#9999999;",
        "It is available at example.com for one or two days.",
        "We met at noon. Then one, two, three people left at 10.30.",
        "Версия 1.2.3 и номер 4111 1111 1111 1112, адрес 300.1.1.1",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert detect_spans(text) == []


def test_detects_adjacent_numbers_separately():
    numbers = [
        "+1 (202) 555-0199",
        "4111111111111111",
        "4012-8888-8888-1881",
        "192.0.2.17",
        "5555555555554444",
    ]
    text = " ".join(numbers)
    assert {text[span.start : span.end] for span in detect_spans(text)} == set(numbers)


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1 ",
        " ",
        "a.",
        "one ",
        " at a dot",
        "+1",
        "-at-a-dot",
        "&#49;",
        "_at_a",
    ):
        detect_spans(fragment * 50_000 + "@")
    assert time.process_time() - start_time < 20


def test_detects_and_masks_pii_in_dataframe(spark):
    long_text = "filler " * 200_000
    masked_by_text = {
        "Mail jo [at] example [dot] org or call +1 (202) 555-0199.": "Mail [EMAIL] or call [PHONE].",
        "root@192.0.2.1 paid with 4111-1111-1111-1111": "[EMAIL] paid with [CARD]",
        f"{long_text}192.0.2.1": f"{long_text}[IP]",
    }
    documents = [
        *enumerate(masked_by_text),
        *corpora.edge_case_documents(random.Random(2)),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, documents)
    )
    span_counts = [
        len(row.pii_spans) for row in pii.find_personal_data(docs_df).collect()
    ]
    assert span_counts == [2, 3, 1] + [0] * (len(documents) - 3)
    rows = pii.mask_personal_data(docs_df).collect()
    assert [row.text for row in rows] == [
        masked_by_text.get(text, text) for _, text in documents
    ]
    assert corpora.conflicting_columns_preserved(rows)
