"""Data quality metrics for incoming reports: completeness, lateness and receiver coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    inline,
    isnull,
    lit,
    size,
    trim,
    when,
    zeroifnull,
)

from skytally.functions.columns import make_struct
from skytally.functions.epochs import utc_date
from skytally.ingest.reports import POLLED_BOX, deduplicate_reports, has_coordinates
from skytally.operators.running import in_quantile_blocks, with_preceding_max

STALE_FIX_SECONDS = 60
LATENESS_LIMITS = (0, 90, 300, 900, 3600, 86400)


def compute_daily_quality(report_log: DataFrame) -> DataFrame:
    """Count reports and data quality issues per contact day and position source."""
    day = utc_date("last_contact").alias("contact_day")
    issue_conditions = {
        "no_fix": isnull("time_position") | ~has_coordinates(),
        "stale_fix": col("last_contact") - col("time_position") > STALE_FIX_SECONDS,
        "no_callsign": isnull("callsign") | (trim("callsign") == ""),
        "no_altitude": ~col("on_ground") & isnull("geo_altitude"),
        "outside_box": has_coordinates() & ~POLLED_BOX.holds_report(),
    }
    raw_counts = report_log.groupBy(day, "position_source").agg(
        count("*").alias("reports"),
        count_distinct("icao24").alias("aircraft"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    # Count deduplicated rows instead of flagging replaced ones, so duplicates can be dropped before the shuffle.
    deduped_counts = (
        deduplicate_reports(report_log)
        .groupBy(day, "position_source")
        .count()
        .toDF("kept_day", "kept_source", "kept")
    )
    join_condition = equal_null("contact_day", "kept_day") & equal_null(
        "position_source", "kept_source"
    )
    replaced = (col("reports") - zeroifnull("kept")).alias("replaced")
    return raw_counts.join(deduped_counts, join_condition, "left").select(
        "contact_day",
        "position_source",
        "reports",
        "aircraft",
        replaced,
        *issue_conditions,
    )


def count_late_reports(
    report_log: DataFrame, delays: Sequence[int] = LATENESS_LIMITS
) -> DataFrame:
    """Count the reports that would be dropped as late for each watermark delay, in seconds."""
    bucketed = in_quantile_blocks(
        report_log.select("ingest_seq", "icao24", "last_contact"), "ingest_seq"
    )
    lateness = col("newest_seen") - col("last_contact")
    per_aircraft = (
        with_preceding_max(bucketed, "newest_seen", "last_contact", order="ingest_seq")
        .groupBy("icao24")
        .agg(
            count("*").alias("reports"),
            *(count_if(lateness > delay).alias(f"over_{delay}") for delay in delays),
        )
    )
    profile = [
        make_struct(
            limit_s=lit(delay),
            late_reports=zeroifnull(F.sum(f"over_{delay}")),
            late_aircraft=count_if(col(f"over_{delay}") > 0),
            late_share=F.sum(f"over_{delay}") / F.sum("reports"),
        )
        for delay in delays
    ]
    return per_aircraft.agg(array(*profile).alias("profile")).select(inline("profile"))


def compute_receiver_coverage(reports: DataFrame) -> DataFrame:
    """Compute report counts and a bounding box per ground receiver, including how many reports only it received."""
    lon, lat = (
        when(has_coordinates(), col(axis)) for axis in ("longitude", "latitude")
    )
    return (
        reports.withColumn("receivers", array_except("sensors", array(lit(None))))
        .withColumn("is_sole", size("receivers") == 1)
        .withColumn("receiver_id", explode("receivers"))
        .groupBy("receiver_id")
        .agg(
            count("*").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            count_if("is_sole").alias("sole_reports"),
            F.max("last_contact").alias("final_contact"),
            F.min(lon).alias("min_lon"),
            F.max(lon).alias("max_lon"),
            F.min(lat).alias("min_lat"),
            F.max(lat).alias("max_lat"),
        )
    )
