"""Queries that profile source columns for use as keys, watermarks and event timestamps."""

from pyspark.sql import DataFrame, SparkSession

from stampwatch.frames import union_by_name
from stampwatch.operators import profiling
from stampwatch.operators.key_search import find_candidate_keys
from stampwatch.queries.dataset import (
    ACTIVITY_FACT,
    APP_SKILLS,
    APPLICANT_TAGS,
    AS_OF,
    REQ_NOTES,
    ExportedDataset,
)
from stampwatch.sources.scan import report_per_source

CANDIDATE_KEYS = {
    ACTIVITY_FACT.name: [["activitykey"], ["actid"]],
    APPLICANT_TAGS.name: [
        ["tagid"],
        ["tagapplicant", "tagtag"],
        ["tagapplicant", "tagtag", "tagdetail"],
    ],
    APP_SKILLS.name: [["skillid"]],
    REQ_NOTES.name: [["noteid"]],
}


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's single-column and composite candidate keys for duplicates and nulls."""

    def profile_keys(source_df, spec):
        return union_by_name(
            profiling.key_profile(source_df, key) for key in CANDIDATE_KEYS[spec.name]
        )

    return report_per_source(
        spark, ExportedDataset(spark, data_dir).located(), profile_keys
    )


def key_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every source column as a candidate key using a cheap, approximate profile."""
    specs = ExportedDataset(spark, data_dir).located()
    return report_per_source(
        spark, specs, lambda df, _: profiling.key_profile_approx(df)
    )


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source timestamp column to distinguish event times from bulk-load times."""
    specs = ExportedDataset(spark, data_dir).located()
    return report_per_source(
        spark, specs, lambda df, _: profiling.timestamp_profile(df, AS_OF)
    )


def candidate_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal column sets at least 99.5% unique in APPLICANT_TAGS and ACTIVITY_FACT."""
    specs = ExportedDataset(spark, data_dir).located([APPLICANT_TAGS, ACTIVITY_FACT])
    return report_per_source(spark, specs, lambda df, _: find_candidate_keys(df))


def key_inversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two activity IDs increase with time and could serve as a watermark."""
    activities = ExportedDataset(spark, data_dir).source(ACTIVITY_FACT)
    return profiling.key_inversion_rate(
        activities, ["activitykey", "actid"], ACTIVITY_FACT.ts_col
    )
