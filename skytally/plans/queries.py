"""Query wrappers for the batch jobs. Each runs its job in a scratch folder and reads back the output."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.dataset import Dataset
from skytally.plans import state
from skytally.plans.boundaries import load_boundaries, relabel_history
from skytally.plans.dashboard import write_dashboard
from skytally.plans.editions import write_edition_metrics
from skytally.plans.feed import run_feed
from skytally.plans.maps import write_map_layers
from skytally.plans.transform import TransformOutputs, run_transform
from skytally.regions.boundaries import with_shape_stats
from skytally.sources.filesystem import create_scratch_folder
from skytally.sources.geoparquet import read_geoparquet, write_geoparquet
from skytally.sources.tables import read_table
from skytally.streaming.consumer import StateConsumer, TransitionConsumer
from skytally.streaming.replay import replay_in_batches, replay_batch_number
from skytally.traffic.rates import Flows


def traffic_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's region metrics: entrances and exits per hour and per square kilometre."""
    return (
        _build_transform_outputs(spark, data_dir)
        .region_metrics()
        .drop("properties", "geometry_type", "polygons")
    )


def static_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers of the aircraft, cruising density and traffic density maps."""
    return write_map_layers(
        _build_transform_outputs(spark, data_dir), create_scratch_folder(spark, "maps")
    )


def region_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each region's last five minutes of activity."""
    return write_dashboard(
        _build_transform_outputs(spark, data_dir),
        create_scratch_folder(spark, "dashboard"),
    )


def geoparquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the region metrics through GeoParquet and return one row per vertex."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_folder(spark, "export")
    write_geoparquet(
        Flows.of_positions(dataset.positions).region_metrics(dataset.airspace.regions),
        path,
    )
    return (
        read_geoparquet(spark, path, schemas.REGION_METRICS)
        .selectExpr("*", "posexplode_outer(polygons) AS (polygon_pos, rings)")
        .selectExpr("*", "posexplode(rings) AS (ring_pos, ring)")
        .selectExpr("*", "posexplode(ring) AS (vertex_pos, vertex)")
        .selectExpr(
            "ident",
            "polygon_pos",
            "ring_pos",
            "vertex_pos",
            "vertex[0] AS longitude",
            "vertex[1] AS latitude",
            "geometry_type",
            "total_events",
        )
    )


def feed_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region metrics end to end from raw feed responses and boundary downloads."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "feed")
    for responses in replay_in_batches(
        dataset.table("poll_responses"), "response_id", count=1
    ):
        run_feed(responses, dataset.table("boundary_files"), folder)
    return (
        TransformOutputs(spark, folder)
        .region_metrics()
        .drop("properties", "geometry_type", "polygons")
    )


def boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every valid boundary download, with the size and bounds of their shapes."""
    features = load_boundaries(
        read_table(spark, data_dir, "boundary_files"),
        create_scratch_folder(spark, "boundaries"),
    )
    return with_shape_stats(features).drop(
        "fetched_at", "geometry_json", "properties", "text_properties"
    )


def boundary_change_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose region changes under the latest boundary edition."""
    dataset = Dataset(spark, data_dir)
    return relabel_history(
        dataset.reports,
        dataset.airspace,
        dataset.table("boundary_files"),
        create_scratch_folder(spark, "relabel"),
    )


def edition_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region metrics of each boundary edition over its validity period."""
    dataset = Dataset(spark, data_dir)
    metrics = write_edition_metrics(
        dataset.reports,
        dataset.table("boundary_files"),
        create_scratch_folder(spark, "editions"),
    )
    leading_cols = ["file_id", "ident", "objectid", "region_name", "further_properties"]
    return metrics.select(
        *leading_cols,
        *metrics.drop(*leading_cols, "properties", "geometry_type", "polygons").columns
    )


def message_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages into the stored state table and return it with each row's outcome."""
    consumer = StateConsumer(spark, create_scratch_folder(spark, "consumer"))
    consumer.restore(read_table(spark, data_dir, "stored_states"))
    return state.merge_messages(consumer, read_table(spark, data_dir, "topic_messages"))


def daily_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the report log into the state table in two batches and return a daily summary."""
    report_log = read_table(spark, data_dir, "state_reports")
    path = create_scratch_folder(spark, "states")
    batch_number = replay_batch_number(report_log, "ingest_seq", count=2)
    state.compact_log(report_log.filter(batch_number == 0), path)
    return state.summarise_days(
        report_log, state.compact_log(report_log.filter(batch_number == 1), path)
    )


def incremental_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored states' transition log before and after applying new, late and corrected messages."""
    dataset = Dataset(spark, data_dir)
    consumer = TransitionConsumer(
        spark, create_scratch_folder(spark, "transitions"), dataset.airspace
    )
    consumer.restore(dataset.table("stored_states"))
    old_log = consumer.result()
    consumer.consume(dataset.table("topic_messages"))
    return state.diff_transition_logs(old_log, consumer.result())


def _build_transform_outputs(spark: SparkSession, data_dir: str) -> TransformOutputs:
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "transform")
    run_transform(dataset.reports, dataset.airspace, folder)
    return TransformOutputs(spark, folder)
