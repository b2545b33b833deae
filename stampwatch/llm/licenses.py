"""Detect licence notices in documents by the Dice coefficient of word bigrams against templates.

The scan is a single expression of built-in Spark functions, so it needs no join or shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampwatch.frames import create_local_df
from stampwatch.llm.expressions import let, shingles
from stampwatch.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    build_standard_templates,
)
from stampwatch.llm.tasks import expand_struct

# Templates are embedded in the query plan. This limit fits a few hundred full licence texts.
MAX_TEMPLATE_CHARS = 5_000_000

# Delimiters for paragraphs (a line with no letters or digits), lines and sentences.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
LINE_END = r"\n"
SENTENCE_END = r"[.!?]\s"

LICENSE_FIELDS = "license: string, category: string"
TEMPLATES_SCHEMA = (
    f"array<struct<{LICENSE_FIELDS}, bigrams: array<string>, least: int, most: int>>"
)
MATCHES_SCHEMA = f"array<struct<{LICENSE_FIELDS}, dice: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add all detected `licenses`, plus the `license`, `category` and `dice` of the strictest.

    The full text and each paragraph, line and sentence are scored as separate passages. A passage
    matches its most similar template if their sets of normalised word bigrams have a Dice
    coefficient of at least `min_dice`; ties are broken by licence identifier. `licenses` lists
    each licence once with its highest coefficient, strictest category first. For null, empty or
    unmatched text, `licenses` is empty and the other three columns are null.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates = build_standard_templates() if templates is None else templates
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    templates_col = F.from_json(F.lit(json.dumps(prepared)), TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    # Bigrams contain only letters, digits and a space, so they need no SQL escaping.
    in_vocabulary = F.expr(f"pair -> pair IN ('{"', '".join(vocabulary)}')")
    min_shared = min((template["least"] for template in prepared), default=1)

    def filter_to_vocabulary(grams: Column) -> Column:
        return F.array_distinct(F.call_function("filter", grams, in_vocabulary))

    def match_passage(grams: Column) -> Column:
        return let(
            filter_to_vocabulary(grams),
            lambda shared: _find_best_match(
                grams, shared, templates_col, min_shared, min_dice
            ),
        )

    # Prefilter on the full text, which rules out most documents: no passage can share more
    # bigrams with a template than the full text does.
    text = F.col("text")
    is_candidate = let(
        filter_to_vocabulary(bigrams(text)),
        lambda shared: _is_match_candidate(shared, templates_col, min_shared),
    )
    passage_matches = F.transform(
        _split_passages(text),
        lambda passage: let(F.array_distinct(bigrams(passage)), match_passage),
    )
    matches = F.when(is_candidate, F.array_compact(passage_matches)).otherwise(
        F.array().cast(MATCHES_SCHEMA)
    )
    return expand_struct(docs, let(_rank_by_strictness(matches), _summarize_matches))


def bigrams(text: Column) -> Column:
    """Return lowercase word bigrams, with punctuation removed and "licence" spelled "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.array_remove(F.split(normalized, r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda tokens: shingles(tokens, 2))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> list[dict]:
    """Return each template with its bigrams and the size bounds (`least`, `most`) for a match.

    Sets of sizes a and b share at most min(a, b) elements, so a coefficient of t requires b / a to
    lie between t / (2 - t) and its inverse. `least` is also a lower bound on the intersection size.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    schema = StructType.fromDDL("license string, category string, text string")
    bigrams_col = F.array_distinct(bigrams(F.col("text"))).alias("bigrams")
    rows = (
        create_local_df(spark, templates, schema)
        .select("license", "category", bigrams_col)
        .collect()
    )
    min_ratio = min_dice / (2 - min_dice) - 1e-12
    return [
        row.asDict()
        | {
            "least": math.ceil(len(row.bigrams) * min_ratio),
            "most": int(len(row.bigrams) / min_ratio),
        }
        for row in sorted(rows)
        if row.bigrams
    ]


def _split_passages(text: Column) -> Column:
    delimiters = [PARAGRAPH_END, LINE_END, SENTENCE_END, f"{SENTENCE_END}|{LINE_END}"]
    return F.array_distinct(
        F.concat(F.array(text), *(F.split(text, pattern) for pattern in delimiters))
    )


def _count_shared_bigrams(template: Column, shared: Column) -> Column:
    return F.size(F.array_intersect(template["bigrams"], shared))


def _is_match_candidate(shared: Column, templates: Column, min_shared: int) -> Column:
    size = F.size(shared)
    return (size >= min_shared) & F.exists(
        templates,
        lambda t: (size >= t["least"])
        & (_count_shared_bigrams(t, shared) >= t["least"]),
    )


def _find_best_match(
    grams: Column, shared: Column, templates: Column, min_shared: int, min_dice: float
) -> Column:
    """Return a passage's best match, or null. `shared` holds the `grams` found in any template."""
    size = F.size(grams)
    candidates = F.filter(
        templates, lambda t: (F.size(shared) >= t["least"]) & (size <= t["most"])
    )

    def score_template(template: Column) -> Column:
        dice = (
            2
            * _count_shared_bigrams(template, shared)
            / (size + F.size(template["bigrams"]))
        )
        fields = (template[name].alias(name) for name in ("license", "category"))
        return F.struct(*fields, dice.alias("dice"))

    def select_best(matches: Column) -> Column:
        threshold = F.greatest(F.array_max(matches["dice"]), F.lit(min_dice))
        return let(
            threshold,
            lambda cutoff: F.get(F.filter(matches, lambda m: m["dice"] >= cutoff), 0),
        )

    return F.when(
        F.size(shared) >= min_shared,
        let(F.transform(candidates, score_template), select_best),
    )


def _rank_by_strictness(matches: Column) -> Column:
    """Return the best match per licence, sorted by strictness, coefficient and identifier."""

    def add_sort_key(match: Column) -> Column:
        strictness = F.array_position(F.lit(list(CATEGORIES)), match["category"])
        return F.struct(
            (-strictness).alias("a"), (-match["dice"]).alias("b"), match.alias("match")
        )

    def deduplicate_by_license(ranked: Column) -> Column:
        license_ids = ranked["license"]
        return F.filter(
            ranked, lambda m, i: F.array_position(license_ids, m["license"]) == i + 1
        )

    return let(
        F.sort_array(F.transform(F.array_distinct(matches), add_sort_key))["match"],
        deduplicate_by_license,
    )


def _summarize_matches(matches: Column) -> Column:
    strictest = (
        F.get(matches, 0)[name].alias(name) for name in ("license", "category", "dice")
    )
    return F.struct(*strictest, matches.alias("licenses"))
