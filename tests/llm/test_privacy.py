"""PII detection and masking tests. All addresses, numbers and names here are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm.privacy import sanitise, with_sensitive_spans
from wickline.llm.queries import personal_data

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*REFERENCE_PATTERNS, "term"]


def find_entities(text):
    """Yield the span and normalised value of each valid PII match."""
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_sum = sum(
                sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                value = digits if kind in ("card", "phone") else match[0].lower()
                yield (kind, *match.span()), (kind, value)


def brute_force_spans(texts, disclosure=0.9):
    """Yield the sorted sensitive spans of each text."""
    entities = [dict(find_entities(text)) for text in texts]
    word_sets = [
        {word.lower() for word in re.findall(r"[^\W_]+", text)} for text in texts
    ]
    term_doc_freq = Counter(word for words in word_sets for word in words)
    entity_doc_freq = Counter(
        entity for by_span in entities for entity in set(by_span.values())
    )
    joint_doc_freq = Counter(
        (e, w)
        for es, ws in zip(entities, word_sets)
        for e in set(es.values())
        for w in ws
    )

    def discloses_entity(word, entity):
        information_content = -math.log(entity_doc_freq[entity] / len(texts))
        pmi = information_content + math.log(
            joint_doc_freq[entity, word] / term_doc_freq[word]
        )
        return pmi > 0 and pmi >= disclosure * information_content

    for text, doc_entities in zip(texts, entities):
        term_spans = [
            ("term", *word.span())
            for word in re.finditer(r"[^\W_]+", text)
            if any(
                discloses_entity(word[0].lower(), entity)
                for entity in doc_entities.values()
            )
            and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in doc_entities
            )
        ]
        yield sorted(
            [*doc_entities, *term_spans],
            key=lambda span: (span[1], KINDS.index(span[0])),
        )


def spans_by_id(docs, **settings):
    return {
        row["doc"]["doc_id"]: [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ]
        for row in collect_rows(with_sensitive_spans(docs, **settings))
    }


def test_personal_data_spans_match_brute_force(spark, data_dir):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    docs = read_table_rows(data_dir, "documents")
    expected = []
    for doc, spans in zip(docs, brute_force_spans([doc["text"] or "" for doc in docs])):
        pii_spans = [span for span in spans if span[0] != "term"]
        counts = {
            f"n_{kind}": [span[0] for span in pii_spans].count(kind)
            for kind in REFERENCE_PATTERNS
        }
        digest = hashlib.sha256(format_spans(pii_spans).encode()).hexdigest()
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": format_spans(spans),
            }
        )
    assert any("term" in row["spans"] for row in expected)
    assert_same_rows(personal_data(spark, data_dir), expected)


def test_spans_in_fuzzed_text_match_brute_force(spark, at_scale):
    rng = random.Random(0)
    parts = [
        "a",
        "_",
        "@",
        ".",
        "+",
        "-",
        " ",
        "(",
        "😀",
        "é",
        "\n",
        "0",
        "255",
        "256",
        "007",
    ]
    parts += [
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "000000000000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(600)]
    result = spans_by_id(table(spark, "documents", enumerate(texts)), disclosure=0.8)
    assert result == dict(enumerate(brute_force_spans(texts, 0.8)))


def test_long_character_runs_are_scanned_without_truncation(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [f"{run}; a@b.co" for run in runs] + ["x@" + "y." * 100_000 + "z"]
    result = spans_by_id(table(spark, "documents", enumerate(texts)))
    for index, text in enumerate(texts):
        email_start = text.rfind(" ") + 1
        term_spans = [
            ("term", *word.span()) for word in re.finditer(r"\w+", text[:email_start])
        ]
        assert result[index] == [*term_spans, ("email", email_start, len(text))]


def test_disclosing_terms_are_generalised_or_redacted_and_clean_texts_are_unchanged(
    spark,
):
    cases = [
        ("Ask Marlowe Quixby: mq@example.org", "Ask mar* [REDACTED]: [EMAIL]"),
        (
            "😀 MQ@example.org is Marlowe Quixby, once",
            "😀 [EMAIL] is mar* [REDACTED], once",
        ),
        ("+1 10.0.0.12 34 or 4111-1111-1111-1111.", "[PHONE] or [CARD]."),
        *[("ask where the market is",) * 2] * 30,
        (None, None),
        ("", ""),
    ]
    rows = [(index or None, text, "en") for index, (text, _) in enumerate(cases)]
    docs = with_conflicting_columns(table(spark, "documents", rows + rows[:2]))
    result = sanitise(docs, min_texts=2)
    assert result.columns == docs.columns
    assert result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]
    expected = [text for _, text in cases]
    assert Counter(row.text for row in result.collect()) == Counter(
        expected + expected[:2]
    )


def test_long_text_with_many_spans_is_fully_sanitised(spark):
    rng = random.Random(0)
    separators = [" ", "\n", " 😀 ", " é\r\n", " " + "😀." * 400]
    input_parts = ["ann@example.org"]
    expected_parts = ["[EMAIL]"]
    for index, separator in enumerate(
        rng.choices(separators, [300, 100, 50, 50, 1], k=100_000)
    ):
        rare_term = "".join(chr(0x4E00 + digit) for digit in divmod(index, 1000)) * 2
        input_parts += [separator, rare_term if index % 2 else f"Mar{rare_term}"]
        expected_parts += [separator, "[REDACTED]" if index % 2 else "mar*"]
    clean_texts = ["é market"] * 30
    docs = table(
        spark, "documents", enumerate(["".join(input_parts) + " é.", *clean_texts])
    )
    long_text, *other_texts = (row.text for row in sorted(sanitise(docs).collect()))
    assert long_text.split(" ") == ("".join(expected_parts) + " é.").split(" ")
    assert other_texts == clean_texts
