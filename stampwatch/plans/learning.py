"""Jobs that persist a model or summary and then compute their results from the stored version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.operators import forecast, key_filter, latency_limits
from stampwatch.operators.cadence import compute_observed_cycles
from stampwatch.operators.detection import filter_insert_candidates, select_stored_keys
from stampwatch.sources.watch_list import WatchList
from stampwatch.state.folders import Folder, VersionedFolder, materialize


def backtest_cycle_model(
    heartbeats: DataFrame, train_until: datetime, output_folder: Folder
) -> DataFrame:
    """Fit a model on the cycles that ended by `train_until`, and forecast the later ones.

    Cycles flagged `blind` reflect the poller more than the table, so they are excluded from both
    training and forecasting.
    """
    cycles = materialize(compute_observed_cycles(heartbeats).where(~F.col("blind")))
    is_training = F.col("cycle_end") <= timestamp_ntz_literal(train_until)
    model = VersionedFolder(output_folder).replace(
        forecast.fit_cycle_model(cycles.where(is_training))
    )
    return forecast.forecast_cycles(cycles.where(~is_training), model)


def backtest_latency_limits(
    changes: DataFrame, train_until: datetime, output_folder: Folder
) -> DataFrame:
    """Fit latency limits on the events observed by `train_until`, and flag later outliers."""
    is_training = F.col("observed_at") <= timestamp_ntz_literal(train_until)
    fitted_limits = latency_limits.fit_latency_limits(changes.where(is_training))
    stored_limits = VersionedFolder(output_folder).replace(fitted_limits)
    return latency_limits.flag_unusual_latency(
        changes.where(~is_training), stored_limits
    )


def detect_inserts_approx(
    source_rows: DataFrame,
    seen_keys: DataFrame,
    specs: WatchList,
    as_of: datetime,
    output_folder: Folder,
) -> DataFrame:
    """Persist a probabilistic filter of the seen keys, and detect new keys using only that filter.

    Seen keys are never reported, but filter false positives hide a very small fraction of new keys.
    """
    stored_filter = VersionedFolder(output_folder).replace(
        key_filter.build_key_filter(select_stored_keys(seen_keys, specs))
    )
    new_keys = key_filter.keys_not_in_filter(
        filter_insert_candidates(source_rows, specs, as_of), stored_filter
    )
    return new_keys.select("target_table", "row_pk")
