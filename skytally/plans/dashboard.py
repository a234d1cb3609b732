"""The dashboard job: store each region's recent-activity view for a front end to serve."""

from pyspark.sql import DataFrame

from skytally.dashboard.recent import WINDOW_SECONDS, RecentActivity
from skytally.plans.transform import TransformOutputs
from skytally.sources.tables import write_output

DISPLAY_ORDER = ("selected_ident", "board_rank", "callsign")


def write_dashboard(
    outputs: TransformOutputs,
    folder: str,
    region: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Overwrite the entrances, exits, active regions, aircraft and summary tables, and return the summary."""
    scopes = outputs.region_scopes()
    activity = RecentActivity(
        outputs.positions(), outputs.transitions(), region, window_seconds, scopes
    )
    write_output(activity.entrance_board().orderBy(*DISPLAY_ORDER), folder, "entrances")
    write_output(activity.exit_board().orderBy(*DISPLAY_ORDER), folder, "exits")
    write_output(
        activity.active_regions(outputs.region_metrics()), folder, "active_regions"
    )
    aircraft = write_output(activity.aircraft(), folder, "aircraft")
    return write_output(activity.summary(aircraft), folder, "summary")
