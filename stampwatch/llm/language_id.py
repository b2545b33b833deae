"""Language identification using one interpolated Kneser-Ney character model per language."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.llm.characters import (
    MARK,
    Sequences,
    code_points,
    normalize_texts,
    classify_code_points,
)
from stampwatch.llm.ngrams import (
    CharacterModel,
    count_ngrams,
    cross_entropies,
    kneser_ney,
)
from stampwatch.llm.tasks import (
    to_list_array,
    to_struct_array,
    make_text_udf,
    to_matrix,
    expand_struct,
)
from stampwatch.llm.training import PlattScaling, sample_within_budget
from stampwatch.operators.joins import lookup_join
from stampwatch.state.folders import PersistFn, scratch_space

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)

# A false rejection costs more than a false acceptance, so rejection requires odds of 9 to 1.
MIN_FIT = 0.1

# Texts that fit no single language are rescored in chunks of this length.
CHUNK_CHARS = 128


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and a calibrator mapping excess cross-entropy to a fit probability.

    `usual_bits` is each language's baseline (median) cross-entropy. It is NaN for languages without
    calibration data, and texts predicted as those languages are never rejected.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual_bits: np.ndarray
    fit: PlattScaling = PlattScaling()

    def entropies(self, texts: list[str]) -> pa.Array:
        return to_list_array(cross_entropies(self.models, letters(texts)))

    def predict(self, min_fit: float, texts: list[str]) -> pa.Array:
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropies = np.full(len(texts), np.nan)
        rejected = ~has_letters
        if self.models:
            chars = letters(texts)
            entropies = cross_entropies(self.models, chars)[has_letters]
            best_idx = entropies.argmin(axis=1)
            best_entropy = entropies.min(axis=1)
            likelihood_ratios = np.exp2(
                (best_entropy[:, None] - entropies) * chars.lengths[has_letters, None]
            )
            fit_prob = np.nan_to_num(
                self.fit(best_entropy - self.usual_bits[best_idx]), nan=1.0
            )
            predictions[has_letters] = np.array(self.languages, object)[best_idx]
            scores[has_letters], min_entropies[has_letters] = (
                fit_prob / likelihood_ratios.sum(axis=1),
                best_entropy,
            )
            rejected[has_letters] = fit_prob < min_fit
            needs_rescore = rejected & has_letters
            chunked_fit_prob = self._fit_in_parts(
                chars.where(np.repeat(needs_rescore, chars.lengths))
            )
            rejected[needs_rescore] = chunked_fit_prob[needs_rescore] < min_fit
        cross_entropy = pa.array(min_entropies, mask=np.isnan(min_entropies))
        return to_struct_array(
            lang_pred=predictions,
            score=scores,
            cross_entropy=cross_entropy,
            rejected=rejected,
        )

    def _fit_in_parts(self, texts: Sequences) -> np.ndarray:
        """Return each text's fit probability, allowing a different language for each chunk."""
        text_indices = texts.owners()
        num_chars = len(texts.values)
        starts = np.flatnonzero(
            (np.arange(num_chars) - texts.bounds[text_indices]) % CHUNK_CHARS == 0
        )
        chunks = Sequences(texts.values, np.append(starts, num_chars))
        entropies = cross_entropies(self.models, chunks)
        excess_bits = (
            entropies.min(axis=1) - self.usual_bits[entropies.argmin(axis=1)]
        ) * chunks.lengths
        mean_excess = np.bincount(
            text_indices[starts], excess_bits, len(texts)
        ) / np.maximum(texts.lengths, 1)
        return np.nan_to_num(self.fit(mean_excess), nan=1.0)


def letters(texts: list[str]) -> Sequences:
    """Normalize texts to model input: words of case-folded letters, each followed by one space."""
    chars = code_points(normalize_texts(texts))
    in_word = classify_code_points(chars.values) >= MARK
    masked_chars = Sequences(np.where(in_word, chars.values, ord(" ")), chars.bounds)
    return masked_chars.where(in_word | np.roll(in_word, 1))


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_train_docs: int = 20_000,
    max_train_chars: int = 8_000_000,
) -> LanguageIdentifier:
    """Train an identifier on `text` with `lang` as the label, ignoring rows that lack either.

    Whole texts are sampled evenly across languages, up to roughly `max_train_docs` and
    `max_train_chars`, which also bounds model size. A fifth is held out to calibrate rejection.
    """
    label = F.col("lang").cast("string")
    examples = docs.select(F.col("doc_id").alias("id"), label.alias("label"), "text")
    with scratch_space(docs.sparkSession) as persist:
        sample = sample_within_budget(
            examples, max_train_docs, max_train_chars, persist
        )
        counts = count_ngrams(
            _get_language_specific_sentences(sample.where("NOT calibrates"), persist),
            letters,
            order,
        )
        models = tuple(
            kneser_ney(language_counts) for language_counts in counts.values()
        )
        identifier = LanguageIdentifier(
            tuple(counts), models, np.full(len(counts), np.nan)
        )
        is_valid = F.col("label").isin(list(counts)) & F.col("text").rlike(r"\p{L}")
        return _calibrate(identifier, sample.where(F.col("calibrates") & is_valid))


def _get_language_specific_sentences(
    sample: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return each language's distinct sentences, excluding boilerplate shared across languages.

    If all of a language's sentences are shared, keep those that occur in the fewest languages.
    """
    sentences = sample.withColumn(
        "text", F.explode(F.split("text", r"[.!?\n]\s*+"))
    ).distinct()
    label_count = F.count("*").over(Window.partitionBy("text"))
    sentence_counts = persist(
        sentences.where(F.col("text").rlike(r"\p{L}")).withColumn("labels", label_count)
    )
    min_counts = sentence_counts.groupBy("label").agg(F.min("labels").alias("labels"))
    return lookup_join(sentence_counts, min_counts, ["label", "labels"], "text")


def _calibrate(identifier: LanguageIdentifier, sample: DataFrame) -> LanguageIdentifier:
    """Fit baseline cross-entropies and a Platt scaler for detecting out-of-distribution texts.

    Each text provides two negative examples: its score under the best other-language model, and its
    reversed text's score under its own model. The latter works even with a single language.
    """
    entropies_udf = make_text_udf(
        sample.sparkSession, LanguageIdentifier.entropies, "array<double>", identifier
    )
    scored = sample.select(
        "label",
        F.xxhash64("text").alias("order"),
        entropies_udf("text").alias("forward"),
        entropies_udf(F.reverse("text")).alias("backward"),
    )
    table = scored.toArrow().sort_by([("label", "ascending"), ("order", "ascending")])
    if not len(table):
        return identifier
    label_mask = table["label"].to_numpy()[:, None] == np.array(
        identifier.languages, object
    )
    forward, backward = (
        to_matrix(table[name], label_mask.shape[1]) for name in ("forward", "backward")
    )
    baseline = np.ma.median(np.ma.masked_array(forward, ~label_mask), axis=0).filled(
        np.nan
    )
    other_entropies = np.where(label_mask, np.inf, forward)
    other_excess = (
        other_entropies.min(axis=1) - baseline[other_entropies.argmin(axis=1)]
    )
    excess = np.concatenate(
        [
            (forward - baseline)[label_mask],
            (backward - baseline)[label_mask],
            other_excess,
        ]
    )
    is_positive = np.arange(len(excess)) < len(table)
    is_finite = np.isfinite(excess)
    calibrator = PlattScaling.fit(excess[is_finite], is_positive[is_finite])
    return replace(identifier, usual_bits=baseline, fit=calibrator)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_fit: float = MIN_FIT
) -> DataFrame:
    """Add language prediction columns, computed from `text` alone and without a shuffle.

    - `lang_pred`: the language with the lowest `cross_entropy`, in bits per character. Ties are
      broken by language name.
    - `score`: the calibrated probability that the text fits that language, multiplied by the
      language's normalized likelihood.
    - `rejected`: whether the fit probability is below `min_fit`, e.g. for a language unseen in
      training. A text that only mixes known languages gets a low score but is not rejected.

    Texts that are null or have no letters are labeled `und`, scored 0 and rejected. If the
    identifier has no languages, all other texts are also labeled `und` but are not rejected.
    """
    return expand_struct(docs, _predict_language(docs, identifier, min_fit))


def filter_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_fit: float = MIN_FIT
) -> DataFrame:
    """Return the documents not rejected by `identify_languages`, preserving the input schema."""
    return docs.where(~_predict_language(docs, identifier, min_fit)["rejected"])


def _predict_language(
    docs: DataFrame, identifier: LanguageIdentifier, min_fit: float
) -> Column:
    spark = docs.sparkSession
    return make_text_udf(
        spark, LanguageIdentifier.predict, PREDICTION_SCHEMA, identifier, min_fit
    )("text")
