"""Queries on traffic networks."""

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.networks import airfields, flows, groups
from skytally.tracks.events import find_movements
from skytally.traffic.density import cruising_density
from skytally.traffic.visits import find_confirmed_transitions, find_visits


def region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of handovers between each pair of regions along observed flows."""
    return flows.compute_region_reachability(
        find_confirmed_transitions(find_visits(Dataset(spark, data_dir).labelled_fixes))
    )


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quarter-degree cells by their PageRank in the traffic flow graph."""
    return flows.rank_cells(Dataset(spark, data_dir).fixes)


def ground_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected components of cells with surface reports."""
    return airfields.find_ground_sites(Dataset(spark, data_dir).reports)


def airfield_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips between detected airfields by origin and destination."""
    dataset = Dataset(spark, data_dir)
    return airfields.build_origin_destination_table(
        dataset.reports, find_movements(dataset.labelled_fixes)
    )


def cruise_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent busy hexagons of the density map into corridors."""
    return groups.find_corridors(cruising_density(Dataset(spark, data_dir).positions))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft by shared callsigns to identify fleets and aircraft that callsign-keyed views merge."""
    return groups.find_identity_groups(Dataset(spark, data_dir).reports)
