"""URL filtering by explicit rules, falling back to the likelihood ratio of two character models."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.llm.characters import Sequences, code_points
from stampwatch.llm.expressions import let
from stampwatch.llm.ngrams import (
    CharacterModel,
    collect_ngrams,
    cross_entropies,
    build_ngram_table,
    build_variable_order_model,
)
from stampwatch.llm.stored_ngrams import StoredNgramModels, cross_entropies_via_join
from stampwatch.llm.tasks import (
    to_struct_array,
    make_text_udf,
    temp_column_name,
    expand_struct,
)
from stampwatch.llm.training import PlattScaling, deduplicate_examples
from stampwatch.state.folders import PersistFn, materialize, scratch_space

ALLOW, BLOCK = VERDICTS = "allow", "block"
PREDICTION_SCHEMA = "log_ratio double, block_probability double"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Character models of allowed and blocked URLs; empty if either class had no examples."""

    models: tuple[CharacterModel, ...] | StoredNgramModels
    calibration: PlattScaling = PlattScaling()

    def judge(self, urls: list[str]) -> pa.Array:
        """Score URLs with in-memory models. `classify_urls` also supports stored models."""
        log_ratios = np.zeros(len(urls))
        if self.models:
            allow_entropy, block_entropy = cross_entropies(
                self.models, url_characters(urls)
            ).T
            log_ratios = allow_entropy - block_entropy
        return to_struct_array(
            log_ratio=log_ratios, block_probability=self.calibration(log_ratios)
        )


def url_characters(urls: list[str]) -> Sequences:
    """Return normalized URL code points: scheme stripped, lowercased, and digits replaced by 0."""
    chars = code_points([url.split("://", 1)[-1].lower() for url in urls])
    is_digit = (chars.values >= ord("0")) & (chars.values <= ord("9"))
    return Sequences(np.where(is_digit, ord("0"), chars.values), chars.bounds)


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of ASCII-lowercased `host` and `path`; both empty without "://"."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(
        F.coalesce(lowercase_host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )


def apply_rules(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of `host`, `path`, and the longest matching `rule` with its `verdict`.

    `rule` and `verdict` are null if no rule matches. Block rules win ties on length. The rules are
    inlined in the query plan, so the list should be short.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )

    def match_rules(url_parts: Column) -> Column:
        host, path = url_parts["host"], url_parts["path"]
        matches = [
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                F.lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in sorted_rules
        ]
        url_fields = host.alias("host"), path.alias("path")
        return let(
            F.coalesce(*matches, F.lit(None).cast("array<string>")),
            lambda best: F.struct(
                *url_fields, best[0].alias("rule"), best[1].alias("verdict")
            ),
        )

    return let(split_url(url), match_rules)


def fit_url_model(
    examples: DataFrame,
    max_order: int = 5,
    min_context_count: int = 3,
    *,
    max_broadcast_ngrams: int = 1_000_000,
) -> UrlModel:
    """Train on `url` and `verdict`, ignoring verdicts other than allow and block.

    Examples are deduplicated. 80% of the URLs provide the n-gram counts, and the remaining 20%
    calibrate the log ratio if they include both verdicts. Models with more than
    `max_broadcast_ngrams` n-grams are stored as a table under `spark.checkpoint.dir` instead of
    being broadcast; they produce the same ratios up to rounding.
    """
    valid_df = examples.where(F.col("verdict").isin(*VERDICTS) & (F.col("url") != ""))
    labelled_df = valid_df.selectExpr("verdict AS label", "url AS text")
    with scratch_space(examples.sparkSession) as persist:
        urls_df = deduplicate_examples(labelled_df, len(VERDICTS), persist)
        ngrams_df = persist(
            build_ngram_table(
                urls_df.where("NOT calibrates"), url_characters, max_order
            )
        )
        model_sizes = [size for _, size in ngrams_df.groupBy("label").count().collect()]
        if len(model_sizes) < 2:
            return UrlModel(())
        if sum(model_sizes) <= max_broadcast_ngrams:
            ngrams_by_label = collect_ngrams(ngrams_df, max_order)
            models = tuple(
                build_variable_order_model(ngrams_by_label[label], min_context_count)
                for label in VERDICTS
            )
        else:
            models = StoredNgramModels(
                materialize(ngrams_df), VERDICTS, max_order, min_context_count
            )
        model = UrlModel(models)
        scored_df = _add_url_predictions(
            urls_df.where("calibrates"), model, F.col("text"), persist
        )
        is_blocked = (F.col("label") == BLOCK).alias("positive")
        calibration_df = persist(
            scored_df.select(F.col("log_ratio").alias("score"), is_blocked)
        )
        return replace(model, calibration=PlattScaling.fit_table(calibration_df))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    max_probability: float = 0.5,
) -> DataFrame:
    """Add a `verdict` for each `url`, plus supporting columns. Only stored models need a shuffle.

    `host`, `path` and `rule` come from `apply_rules`. `log_ratio` is the cross-entropy under the
    allow model minus that under the block model, in bits per character, and `block_probability` is
    its calibrated value. If no rule matches, a URL is blocked when that probability exceeds
    `max_probability` or when it has no host (including null URLs). An empty model always gives a
    ratio of 0 and a probability of 0.5.
    """
    url = F.col("url")
    rule_verdict_col = temp_column_name()
    scored_df = _add_url_predictions(pages, model, url, materialize)
    scored_df = expand_struct(scored_df, apply_rules(url, rules)).withColumnRenamed(
        "verdict", rule_verdict_col
    )
    should_block = (F.col("block_probability") > max_probability) | (
        F.col("host") == ""
    )
    verdict = F.coalesce(rule_verdict_col, F.when(should_block, BLOCK).otherwise(ALLOW))
    return scored_df.withColumn("verdict", verdict).drop(rule_verdict_col)


def _add_url_predictions(
    df: DataFrame, model: UrlModel, url: Column, persist_ratios: PersistFn
) -> DataFrame:
    """Add the `PREDICTION_SCHEMA` columns.

    For stored models, one ratio per distinct URL is saved with `persist_ratios` and joined back.
    """
    if not isinstance(model.models, StoredNgramModels):
        predict_udf = make_text_udf(
            df.sparkSession, UrlModel.judge, PREDICTION_SCHEMA, model
        )
        return expand_struct(df, predict_udf(url))
    text = F.coalesce(url, F.lit(""))
    key_col = temp_column_name()
    ratio_col = temp_column_name()
    with scratch_space(df.sparkSession) as persist:
        texts_df = df.select(text.alias("text"))
        scored_df = cross_entropies_via_join(
            model.models, texts_df, url_characters, persist
        )
        ratios_df = persist_ratios(
            scored_df.selectExpr("text", "entropies[0] - entropies[1]").toDF(
                key_col, ratio_col
            )
        )
    probability = model.calibration.of_column(F.col(ratio_col))
    return (
        df.join(ratios_df, text == F.col(key_col), "left")
        .withColumns({"log_ratio": F.col(ratio_col), "block_probability": probability})
        .drop(key_col, ratio_col)
    )
