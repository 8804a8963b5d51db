"""Tests for redacting PII and quasi-identifiers. All addresses, numbers and names are synthetic."""

import random
import re

import pytest

from airledger.llm.identifiers import find_identifiers
from airledger.llm.privacy import PrivacySettings, sanitise
from tests.llm.corpora import collect_by_id, create_documents, with_edge_case_texts


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    weighted = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


# Reference regex and match validator for each kind of identifier.
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def test_identifiers_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [*"aé@.. -+()_0", "a@b.c", "1.2", "255.", "256", "+1 555", "0123"]
    fragments.append("4111 1111 1111 1111")
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            identifier[:3] for identifier in find_identifiers(text)
        ] == expected, text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == REFERENCE_RULES.keys()


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "@a", "+1", "+1 ("])
def test_long_repetitive_input_does_not_take_quadratic_time(unit):
    assert find_identifiers(unit * 300_000 + "@") == []


def test_masks_identifiers_and_generalises_or_removes_quasi_identifiers(
    spark, as_if_large
):
    # The email is in 10 of 104 documents. "Quill" occurs in exactly those, so its disclosure risk is 1.
    # "cellist" and "Elmby" occur in 11, giving 1 - ln(1.1) / ln(10.4) = 0.96; "near" in 14, giving 0.86.
    # "solitary" occurs in two of the ten and nowhere else, so its disclosure risk is also 1.
    profile = "The cellist Quill near Elmby is at Quill@example.org today."
    distant_terms = " the" * 10 + " solitary quill"
    others = [
        "the cellist of Elmby",
        *["near the end"] * 4,
        *["the end is at noon today"] * 82,
    ]
    others += [
        "Zed wrote from 10.0.0.1",
        "😀 +4111111111119 or 4111-1111-1111-1111",
        "Ask İ. Vorn.",
    ]
    texts = with_edge_case_texts(
        [*[profile] * 8, *[profile + distant_terms] * 2, *others]
    )
    settings = PrivacySettings(
        protected_words=("vorn",), broader_terms={"cellist": "musician"}
    )
    actual = collect_by_id(sanitise(create_documents(spark, texts), settings))

    sanitised = "The musician  near [NAME] is at [EMAIL] today."
    assert {doc_id: row["text"] for doc_id, row in actual.items() if row["spans"]} == {
        **dict.fromkeys(range(8), sanitised),
        **dict.fromkeys([8, 9], sanitised + " the" * 10 + "  "),
        97: "Zed wrote from [IP]",
        98: "😀 [PHONE] or [CARD]",
        99: "Ask İ. [NAME].",
    }
    assert all(
        actual[doc_id]["spans"] or actual[doc_id]["text"] == (texts[doc_id] or "")
        for doc_id in texts
    )
    spans = {
        doc_id: [tuple(span.values()) for span in actual[doc_id]["spans"]]
        for doc_id in (0, 98)
    }
    assert spans[0] == [
        ("email", 35, 52),
        ("term", 4, 11),
        ("term", 12, 17),
        ("term", 23, 28),
    ]
    assert spans[98] == [("card", 3, 16), ("card", 20, 39), ("phone", 2, 16)]


def test_removes_quasi_identifiers_at_any_distance_from_the_entity(spark):
    filler = " and so on" * 20
    texts = [f"Marrow{filler} a@example.org", f"a@example.org{filler} Marrow"]
    texts += [
        "Tansy b@example.org",
        "b@example.org Tansy",
        f"Tansy{filler} b@example.org",
    ]
    actual = collect_by_id(
        sanitise(create_documents(spark, dict(enumerate([*texts, *[filler] * 40]))))
    )
    assert [row["text"] for row in actual.values()] == [
        *(
            f"{filler} [EMAIL]",
            f"[EMAIL]{filler} ",
            " [EMAIL]",
            "[EMAIL] ",
            f"{filler} [EMAIL]",
        ),
        *[filler] * 40,
    ]


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    docs = create_documents(spark, dict.fromkeys(range(3), "write to desk@example.org"))
    assert {row["text"] for row in collect_by_id(sanitise(docs)).values()} == {
        "write to [EMAIL]"
    }
