import re
from itertools import pairwise
from random import Random

import pytest

from stampwatch.llm import queries
from stampwatch.llm.license_templates import (
    LICENSE_GRANTS,
    LicenseTemplate,
    build_standard_templates,
)
from stampwatch.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, column, documents, generate_text
from tests.support import index_by_key, get_query_plan, collect_sorted_tuples


def pairs(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATES = [
    (template.license, pairs(template.text)) for template in build_standard_templates()
]


def match_templates_brute_force(text, min_dice=0.8):
    delimiters = [r"\n(?:[^\w\n]|_)*\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n"]
    best_scores = {}
    for bigrams in map(
        pairs,
        {
            text,
            *(part for delimiter in delimiters for part in re.split(delimiter, text)),
        },
    ):
        neg_dice, name = min(
            (-2 * len(bigrams & t) / (len(bigrams) + len(t)), name)
            for name, t in TEMPLATES
        )
        if -neg_dice >= min_dice:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return best_scores


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = Random(0)

    def make_noisy_notice(template):
        # Simulate an inexact license notice by randomly dropping and adding words.
        words = [word for word in template.text.split() if rng.random() > 0.07]
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        return (
            generate_text(template, rng.choice([0, 2, 20]))
            + separator
            + " ".join(words)
        )

    texts = [make_noisy_notice(template) for template in build_standard_templates()]
    actual = column(
        scan_licenses(documents(spark, texts), min_dice=min_dice), "licenses"
    )
    expected = [match_templates_brute_force(text, min_dice) for text in texts]
    assert [
        {match.license: match.dice for match in matches} for matches in actual
    ] == expected
    assert any(expected) and not all(expected)


def test_detects_sample_licenses_without_shuffles_joins_or_python_udfs(sample):
    actual = index_by_key(sample.run(queries.licenses), "doc_id")
    for key, row in index_by_key(sample.sql("FROM documents"), "doc_id").items():
        keyword_match = re.search("(?i)licen|rights", row["text"])
        expected = match_templates_brute_force(row["text"]) if keyword_match else {}
        assert set(filter(None, actual[key]["licenses"].split(","))) == set(expected)
    assert len({row["license"] for row in actual.values()}) == 6
    plan = get_query_plan(queries.licenses(sample.spark, str(sample.path)))
    assert not re.search("Exchange|Join|Python|Arrow", plan)


def test_detects_wrapped_headers_and_ranks_most_restrictive_license_first(spark):
    header = "\n".join(f" * {word}" for word in LICENSE_GRANTS["MIT"].upper().split())
    text = f"/* demo\n *\n{header}\n */\n{generate_text(1)}. Licenced under CC BY-NC 4.0. {generate_text(2)}"
    [row] = scan_licenses(documents(spark, [text])).collect()
    assert (row.license, row.category, row.dice) == ("CC-BY-NC-4.0", "restricted", 1)
    assert [match.license for match in row.licenses] == ["CC-BY-NC-4.0", "MIT"]


def test_handles_ties_edge_case_rows_and_empty_input(odd_docs, no_docs):
    templates = [
        LicenseTemplate(name, "own", generate_text("twin")) for name in "BA"
    ] + [LicenseTemplate("C", "own", "")]
    actual = collect_sorted_tuples(
        scan_licenses(odd_docs, templates), "license", "doc_id"
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert [row for row in actual if row[0]] == [("A", 5), ("A", 5), ("A", 6)]
    assert scan_licenses(odd_docs, []).where("size(licenses) = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(no_docs).collect() == []
