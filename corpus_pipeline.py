"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
All stages but the last preserve the input schema. Stage 1 drops texts that are null or have no
letters, and stage 3 deduplicates repeated rows. Empty input produces empty output.
"""

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from stampwatch.llm.corpus import (
    MAX_HAMMING_DISTANCE,
    SEQUENCE_LENGTH,
    SHINGLE_SIZE,
    TOKENIZER_FILE,
    Corpus,
)
from stampwatch.llm.decontamination import drop_contaminated
from stampwatch.llm.language_id import fit_language_identifier, filter_known_languages
from stampwatch.llm.packing import pack_documents
from stampwatch.llm.quality_classifier import (
    fit_quality_classifier,
    filter_high_quality,
)
from stampwatch.llm.simhash import drop_near_duplicates
from stampwatch.llm.tokenizing import resolve_tokenizer_path
from stampwatch.session import build_session
from stampwatch.state.folders import Folder, VersionedFolder, materialize, scratch_space

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known corpus language, or all with a letter if `lang` has no labels."""
    return filter_known_languages(docs, fit_language_identifier(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a high-quality probability of at least 0.5, or all if none is labelled."""
    labels = Corpus(spark, sf_dir).read("labels")
    return filter_high_quality(docs, fit_quality_classifier(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_SIZE, MAX_HAMMING_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).test_items())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return token id chunks with their training sequence positions."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is materialized in the shared checkpoint directory, so losing an executor
    reruns only that executor's tasks. Intermediate outputs are deleted; the final one is retained.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> Iterator[tuple[str, Folder]]:
    """Run the pipeline with durable checkpoints, yielding each stage's name and output folder.

    A checkpoint is valid only once fully written. Rerunning with the same `output` resumes after
    the last completed stage, or restarts if an input file has changed. Nothing is deleted.
    """
    corpus = Corpus(spark, sf_dir)
    docs = corpus.read("documents")
    input_version = list(map(corpus.signature, INPUT_TABLES))
    for name, stage in STAGES:
        checkpoints = VersionedFolder(Folder(spark, output) / name)
        if checkpoints.notes(checkpoints.latest()).get("made_from") != input_version:
            checkpoints.replace(stage(spark, docs, sf_dir), made_from=input_version)
        stage_output = checkpoints.current()
        yield name, stage_output
        docs = stage_output.read()
        input_version = stage_output.name


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Filter, deduplicate, decontaminate and pack a corpus, printing each stage's row count."""
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "corpus", help=f"a folder with the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "output", help="a folder for the results; give the same one to resume"
    )
    args = parser.parse_args(argv)
    for name, stage_output in run_with_checkpoints(
        spark or build_session(), args.corpus, args.output
    ):
        print(f"{name}: {stage_output.read().count()} rows in {stage_output.path}")


if __name__ == "__main__":
    main()
