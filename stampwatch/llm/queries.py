"""Queries that run each corpus operator with production settings on a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.llm.corpus import (
    MAX_HAMMING_DISTANCE,
    SEQUENCE_LENGTH,
    SHINGLE_SIZE,
    TOKENIZER_FILE,
    Corpus,
)
from stampwatch.llm.decontamination import find_leaks, worst_leak
from stampwatch.llm.html_text import extract_text
from stampwatch.llm.language_id import fit_language_identifier, identify_languages
from stampwatch.llm.licenses import scan_licenses
from stampwatch.llm.packing import pack_documents
from stampwatch.llm.quality_classifier import fit_quality_classifier, score_quality
from stampwatch.llm.quality_rules import apply_quality_rules
from stampwatch.llm.sharding import assign_shards
from stampwatch.llm.simhash import find_near_duplicate_groups
from stampwatch.llm.tokenizing import resolve_tokenizer_path
from stampwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)

NUM_SHARDS = 8

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Labels training URLs that match no rule: block if the host contains one of these words,
# otherwise allow.
BLOCKED_HOST_PATTERN = (
    r"\b(ads|adult|bets?|casino|pills|poker|porn|spam|viagra|warez|xxx)\b"
)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters; `held_out` flags the rest."""
    docs = Corpus(spark, sf_dir).read("documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _in_fold(2, of=4))
    identifier = fit_language_identifier(docs.where("NOT held_out"))
    return identify_languages(docs, identifier).drop("text", "lang")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality, training on two thirds of the labels; `held_out` flags the rest."""
    corpus = Corpus(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    docs = corpus.read("documents")
    classifier = fit_quality_classifier(docs, corpus.read("labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text).cast("long") + 1
    catalog = (
        Corpus(spark, sf_dir)
        .read("documents")
        .select(
            "doc_id",
            "lang",
            "source",
            size.alias("size"),
            F.log(size).alias("log_size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    dimensions = ["lang", "source", "log_size"]
    assignments = assign_shards(
        catalog, dimensions, shards=NUM_SHARDS, group="text_hash"
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the leak count and worst leak's metrics."""
    corpus = Corpus(spark, sf_dir)
    leaks = find_leaks(
        corpus.read("documents").select("doc_id", "text"), corpus.test_items()
    )
    return leaks.withColumn("worst", worst_leak(F.col("leaks"))).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS leaked_items",
        "worst.*",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(Corpus(spark, sf_dir).read("pages")).select(
        "page_id", "url", "text"
    )


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's most restrictive license and the IDs of all detected licenses."""
    scanned = scan_licenses(Corpus(spark, sf_dir).read("documents"))
    license_ids = F.array_join("licenses.license", ",").alias("licenses")
    return scanned.select("doc_id", "license", "category", "dice", license_ids)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    docs = Corpus(spark, sf_dir).read("documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to models of allowed and blocked URLs."""
    pages = Corpus(spark, sf_dir).read("pages").select("page_id", "url")
    rule_matches = pages.select(
        "*", F.inline(F.array(apply_rules(F.col("url"), URL_RULES)))
    )
    host_verdict = F.when(F.col("host").rlike(BLOCKED_HOST_PATTERN), BLOCK).otherwise(
        ALLOW
    )
    examples = rule_matches.withColumn("verdict", F.coalesce("verdict", host_verdict))
    classified = classify_urls(pages, fit_url_model(examples), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language and source rules."""
    verdicts = apply_quality_rules(Corpus(spark, sf_dir).read("documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    docs = Corpus(spark, sf_dir).read("documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_SIZE, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the stringified `doc_id` modulo `of` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
