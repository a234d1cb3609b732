"""Compute traffic rates over feed uptime only, so that outages do not lower them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skytally.functions.epochs import HOUR, epoch_second
from skytally.ingest.snapshots import OUTAGE_SECONDS, decode_snapshots
from skytally.operators.latest import latest_per_key
from skytally.operators.reuse import (
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)
from skytally.operators.running import (
    in_even_blocks,
    with_preceding_max,
    with_preceding_sum,
)
from skytally.regions.airspace import Airspace
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY, REQUIRED_COLUMNS
from skytally.traffic.rates import SPAN_PADDING_SECONDS, Flows
from skytally.traffic.transitions import (
    POSITION_ORDER,
    is_region_change,
    with_trimmed_ident,
)

ARRIVAL_ORDER = ("response_id", "vector_pos")


def compute_rates_excluding_outages(
    responses: DataFrame, airspace: Airspace, max_gap: float = OUTAGE_SECONDS
) -> DataFrame:
    """Compute each label's entrances and exits per hour of feed uptime, excluding transitions that span an outage."""
    poll_second = epoch_second("polled_at").alias("second")
    decoded = decode_snapshots(responses).select(
        *ARRIVAL_ORDER,
        *REQUIRED_COLUMNS,
        "time_position",
        *COORDINATE_COLUMNS,
        poll_second
    )
    vectors = materialize(decoded)
    cumulative_downtime, outage_hours, uptime_hours = _compute_outages(
        vectors.select("second").distinct(), max_gap
    )

    reports = latest_per_key(
        vectors.dropna(subset=REQUIRED_COLUMNS), REPORT_KEY, ARRIVAL_ORDER
    ).join(cumulative_downtime, "second")
    is_valid_transition = is_region_change() & (col("lost_s") <= col("previous_lost_s"))
    steps = POSITION_ORDER.steps_where(
        with_trimmed_ident(airspace.enrich(reports)),
        is_valid_transition,
        before=["ident", "lost_s"],
    )
    rates = Flows(
        steps.selectExpr("previous_ident AS ident_prev", "ident AS ident_new"),
        uptime_hours,
    ).rates()
    return rates.select(
        "ident",
        "total_entrances",
        "total_exits",
        lit(outage_hours).cast("double").alias("outage_hours"),
        lit(uptime_hours).cast("double").alias("delivered_hours"),
        "entrances_per_hour",
        "exits_per_hour",
        "events_per_hour",
    )


def _compute_outages(
    poll_seconds: DataFrame, max_gap: float
) -> tuple[DataFrame, float | None, float | None]:
    """Return cumulative outage seconds (`lost_s`) at each `second` with data, plus total outage and uptime hours."""
    gap = col("second") - col("before")
    with_previous = with_preceding_max(
        in_even_blocks(poll_seconds, "second"), "before", "second", order="second"
    )
    gaps, metrics = materialize_with_metrics(
        with_previous.select(
            "second", when(gap > max_gap, gap).otherwise(0).alias("gap_s")
        ),
        lost=F.sum("gap_s") / HOUR,
        delivered=(
            F.max("second") - F.min("second") + SPAN_PADDING_SECONDS - F.sum("gap_s")
        )
        / HOUR,
    )
    cumulative = with_preceding_sum(
        in_even_blocks(gaps, "second"), "earlier", "gap_s", order="second"
    )
    return (
        prepare_lookup(cumulative.selectExpr("second", "earlier + gap_s AS lost_s")),
        metrics["lost"],
        metrics["delivered"],
    )
