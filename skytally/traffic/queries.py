"""Queries on the traffic through each region."""

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.regions.catalog import all_inside_regions
from skytally.sources.filesystem import create_scratch_folder
from skytally.sources.tables import write_output
from skytally.traffic import (
    crossings,
    delivery,
    density,
    mileage,
    rates,
    summaries,
    visits,
)
from skytally.traffic.transitions import find_transitions


def region_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every transition of an aircraft from one region to another."""
    return find_transitions(Dataset(spark, data_dir).positions)


def observation_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation period used as the denominator of hourly rates."""
    return rates.observed_span(Dataset(spark, data_dir).reports)


def traffic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entrances and exits per region, in total and per hour."""
    return rates.Flows.of_positions(Dataset(spark, data_dir).positions).rates()


def outage_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's entrances and exits per hour of feed uptime."""
    dataset = Dataset(spark, data_dir)
    return delivery.compute_rates_excluding_outages(
        dataset.table("poll_responses"), dataset.airspace
    )


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers between each ordered pair of regions."""
    return rates.Flows.of_positions(Dataset(spark, data_dir).positions).matrix()


def hourly_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entrances, exits and aircraft per region and hour, with a rolling 24-hour total."""
    dataset = Dataset(spark, data_dir)
    return rates.hourly_traffic(dataset.positions, dataset.airspace.regions)


def all_features_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic for every airspace feature: centres, sectors, terminal areas and special areas."""
    dataset = Dataset(spark, data_dir)
    return rates.traffic_per_feature(
        dataset.reports, dataset.table("airspace_features")
    )


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's region visits, with their times, duration, and previous and next regions."""
    return visits.find_visits(Dataset(spark, data_dir).labelled_fixes)


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent aircraft per region and day."""
    return visits.daily_peak_occupancy(
        region_visits(spark, data_dir).filter(all_inside_regions("ident"))
    )


def confirmed_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region transitions, excluding spurious ones from missing fixes, outliers and oscillation along a border."""
    return visits.find_confirmed_transitions(region_visits(spark, data_dir))


def crossing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the location and time of each border crossing between two polls."""
    dataset = Dataset(spark, data_dir)
    return crossings.find_border_crossings(
        dataset.labelled_fixes, dataset.airspace.shapes
    )


def handover_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crossings by gate, a section of border where traffic is handed over between two regions."""
    return crossings.crossings_per_gate(crossing_points(spark, data_dir))


def region_distance_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum flight hours and kilometres flown per region and day."""
    return mileage.distance_flown(Dataset(spark, data_dir).labelled_fixes)


def region_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flown and direct distances of transit traffic per region and day."""
    return mileage.compute_detours(Dataset(spark, data_dir).labelled_fixes)


def latest_by_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest airborne position per callsign, for the overview map."""
    dataset = Dataset(spark, data_dir)
    return density.label_latest_airborne(dataset.reports, dataset.airspace)


def cruising_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cruising reports per hexagon, for the density map."""
    return density.cruising_density(Dataset(spark, data_dir).positions)


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of each region's airborne positions, small enough to plot."""
    return density.sample_per_region(Dataset(spark, data_dir).positions)


def altitude_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic by region and altitude band, with subtotals for both dimensions."""
    return summaries.aggregate_by_altitude_band(Dataset(spark, data_dir).positions)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts per region and day, with totals, from stored sketches."""
    sketches = summaries.build_aircraft_sketches(Dataset(spark, data_dir).positions)
    return summaries.merge_sketches(
        write_output(sketches, create_scratch_folder(spark, "summaries"), "sketches")
    )


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of altitude, speed and visit duration per region."""
    dataset = Dataset(spark, data_dir)
    return summaries.region_quantiles(
        dataset.positions, visits.find_visits(dataset.labelled_fixes)
    )
