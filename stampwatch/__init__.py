"""Change detection and freshness analytics on Spark for tables without a change feed."""

from stampwatch.plans.live_views import publish_live_views, set_clock
from stampwatch.plans.maintenance import maintain
from stampwatch.plans.poll import poll_cycle
from stampwatch.plans.replay import replay_captures
from stampwatch.plans.replica import reconcile_replicas, replica_in_force, swap_replicas
from stampwatch.plans.seed import seed
from stampwatch.plans.setup import init_state, verify_access
from stampwatch.plans.sweep import snapshot_sweep
from stampwatch.plans.views import register_views, status_report
from stampwatch.session import build_session
from stampwatch.sources.watch_list import TableSpec, parse_watch_list
from stampwatch.state.store import StateStore

__all__ = [
    "StateStore",
    "TableSpec",
    "build_session",
    "init_state",
    "maintain",
    "parse_watch_list",
    "poll_cycle",
    "publish_live_views",
    "reconcile_replicas",
    "register_views",
    "replay_captures",
    "replica_in_force",
    "seed",
    "set_clock",
    "snapshot_sweep",
    "status_report",
    "swap_replicas",
    "verify_access",
]
