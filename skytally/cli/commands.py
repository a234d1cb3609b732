"""Subcommand handlers. Each handler's docstring is its help text, and the counts it returns are printed as JSON."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally import schemas
from skytally.errors import JobError
from skytally.ingest.messages import log_to_messages
from skytally.ingest.reports import filter_by_box
from skytally.ingest.state_table import open_state_table, read_current_reports
from skytally.plans.boundaries import load_boundaries, relabel_history
from skytally.plans.dashboard import write_dashboard
from skytally.plans.editions import write_edition_metrics
from skytally.plans.feed import run_feed
from skytally.plans.maps import write_map_layers
from skytally.plans.state import compact_log, merge_messages
from skytally.plans.transform import TransformOutputs, run_transform
from skytally.regions.airspace import Airspace
from skytally.registry import get_queries
from skytally.sources.landing import (
    read_boundary_documents,
    read_parquet_stream,
    read_response_stream,
)
from skytally.sources.tables import read_validated, write_with_metrics
from skytally.sources.topics import open_topic
from skytally.streaming.aircraft import ContactSessions, LatestPositions
from skytally.streaming.boards import RegionBoards
from skytally.streaming.consumer import (
    Consumer,
    LabellingConsumer,
    StateConsumer,
    TransitionConsumer,
)
from skytally.streaming.producer import publish_responses
from skytally.streaming.topic_health import TopicHealth
from skytally.streaming.traffic import CruisingGrid, SlidingActivity
from skytally.streaming.transition_log import TransitionLog

LIVE_TABLES = {"sessions": ContactSessions, "density": CruisingGrid}
LIVE_TABLES_BY_REGION = {
    "transitions": TransitionLog,
    "latest": LatestPositions,
    "activity": SlidingActivity,
}


def publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish landed feed responses as one keyed message per state vector."""
    return {
        "published": publish_responses(
            _read_response_stream(spark, args),
            open_topic(args.topic),
            args.folder,
            args.every,
        )
    }


def republish(spark: SparkSession, args: Namespace) -> None:
    """Replay a report log to a topic, preserving per-aircraft ordering."""
    open_topic(args.topic).append(
        log_to_messages(read_validated(spark, args.reports, schemas.REPORTS))
    )


def consume(spark: SparkSession, args: Namespace) -> dict:
    """Stream a topic into the state table FOLDER/states, writing invalid messages to FOLDER/rejects."""
    return _run_consumer(
        _restore_consumer(StateConsumer(spark, args.folder), args), args
    )


def label(spark: SparkSession, args: Namespace) -> dict:
    """Stream a topic into FOLDER/labelled, labelling each message with its region."""
    return _run_consumer(
        LabellingConsumer(spark, args.folder, _airspace(spark, args)), args
    )


def follow(spark: SparkSession, args: Namespace) -> dict:
    """Stream a topic into the transition log FOLDER/transitions, retracting invalidated transitions."""
    return _run_consumer(
        _restore_consumer(
            TransitionConsumer(spark, args.folder, _airspace(spark, args)), args
        ),
        args,
    )


def boards(spark: SparkSession, args: Namespace) -> dict:
    """Stream a topic into FOLDER/states, and maintain each region's entrance and exit boards in FOLDER/boards."""
    return _run_consumer(
        _restore_consumer(
            RegionBoards(spark, args.folder, _airspace(spark, args), args.window), args
        ),
        args,
    )


def watch(spark: SparkSession, args: Namespace) -> dict | None:
    """Track a topic's volume, rejects and staleness per 15-minute window in FOLDER/windows."""
    health = TopicHealth(spark, args.folder)
    health.run(open_topic(args.topic).subscribe(spark, args.batch_limit), args.every)
    return _write_result(health.result(), args.out, "topic_health")


def merge(spark: SparkSession, args: Namespace) -> dict:
    """Upsert all of a topic's messages into FOLDER/states in one batch, and count the outcomes."""
    merged = merge_messages(
        _restore_consumer(StateConsumer(spark, args.folder), args),
        open_topic(args.topic).read(spark),
    )
    return dict(merged.groupBy("outcome").count().collect())


def compact(spark: SparkSession, args: Namespace) -> dict:
    """Merge an incremental batch of the report log into a state table partitioned by day."""
    return {
        "days": len(
            compact_log(
                read_validated(spark, args.reports, schemas.REPORTS), args.states
            ).commits
        )
    }


def tidy(spark: SparkSession, args: Namespace) -> dict:
    """Compact a state table and list its unreferenced folders. Its consumer must be stopped."""
    table = open_state_table(spark, args.states)
    if table is None:
        raise JobError(f"There is no state table at {args.states}.")
    return {"compacted_days": table.compact(), "unused_folders": table.unused_folders()}


def boundaries(spark: SparkSession, args: Namespace) -> dict:
    """Load boundary downloads into OUT/features, and list what is of no use in OUT/unusable and OUT/unusable_shapes."""
    return {
        "features": load_boundaries(
            _read_boundary_downloads(spark, args), args.out, args.newest_only
        ).count()
    }


def transform(spark: SparkSession, args: Namespace) -> dict:
    """Label reports with regions, detect transitions and compute traffic metrics per region."""
    reports = read_current_reports(spark, args.reports)
    reports = filter_by_box(reports) if args.polled_box_only else reports
    return run_transform(
        reports,
        _airspace(spark, args),
        args.out,
        keep_exit_only=not args.drop_exit_only,
    )


def maps(spark: SparkSession, args: Namespace) -> dict:
    """Write the layers of the aircraft, cruising density and traffic density maps."""
    layers = write_map_layers(
        TransformOutputs(spark, args.transformed), args.out, args.untimed_first
    )
    return dict(layers.groupBy("layer").count().collect())


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the boards, active regions and aircraft for each region's lookback window."""
    outputs = TransformOutputs(spark, args.transformed)
    if (
        args.region
        and outputs.region_metrics().filter(col("ident") == args.region).isEmpty()
    ):
        raise JobError(f"No region {args.region} has traffic in {args.transformed}.")
    summary = write_dashboard(outputs, args.out, args.region, args.window)
    summary.orderBy("selected_ident").show(truncate=False)


def feed(spark: SparkSession, args: Namespace) -> dict:
    """Run publish, consume, boundaries and transform in order. Run it again to resume or catch up."""
    topic = open_topic(args.topic) if args.topic else None
    return run_feed(
        _read_response_stream(spark, args),
        _read_boundary_downloads(spark, args),
        args.folder,
        topic,
    )


def relabel(spark: SparkSession, args: Namespace) -> dict:
    """Write OUT/positions using the latest boundary edition, and the changed labels to OUT/label_changes."""
    reports = read_current_reports(spark, args.reports)
    changes = relabel_history(
        reports, _airspace(spark, args), _read_boundary_downloads(spark, args), args.out
    )
    return _write_result(changes, args.out, "label_changes")


def editions(spark: SparkSession, args: Namespace) -> dict:
    """Write OUT/region_metrics for each boundary edition over its effective period."""
    metrics = write_edition_metrics(
        read_current_reports(spark, args.reports),
        _read_boundary_downloads(spark, args),
        args.out,
    )
    return {"region_metrics": metrics.count()}


def live(spark: SparkSession, args: Namespace) -> dict | None:
    """Update a table incrementally as report log files land in REPORTS."""
    if args.table in LIVE_TABLES:
        job = LIVE_TABLES[args.table](spark, args.folder)
    elif args.features:
        job = LIVE_TABLES_BY_REGION[args.table](
            spark, args.folder, _airspace(spark, args)
        )
    else:
        raise JobError(f"The live table {args.table} needs --features.")
    job.run(
        read_parquet_stream(spark, args.reports, schemas.REPORTS, args.batch_limit),
        args.every,
    )
    return _write_result(job.result(), args.out, f"live_{args.table}")


def query(spark: SparkSession, args: Namespace) -> dict | None:
    """Run one query over a folder of input tables. Show the result, or write it to OUT/NAME."""
    query_fn = get_queries()[args.name]
    options = {
        name: vars(args)[name] for name in ("model_dir", "flows") if vars(args)[name]
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(query_fn).parameters.keys()
    ):
        raise JobError(f"The query {args.name} takes no {' or '.join(unsupported)}.")
    return _write_result(query_fn(spark, args.data, **options), args.out, args.name)


def _airspace(spark: SparkSession, args: Namespace) -> Airspace:
    """Load the airspace after validating the required columns. Extra columns are kept as properties."""
    read_validated(spark, args.features, schemas.FEATURES)
    return Airspace.of_centres(spark.read.parquet(args.features))


def _read_response_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.documents:
        return read_response_stream(spark, args.responses, args.batch_limit)
    return read_parquet_stream(
        spark, args.responses, schemas.RESPONSES, args.batch_limit
    )


def _read_boundary_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.documents:
        return read_boundary_documents(spark, args.downloads)
    return read_validated(spark, args.downloads, schemas.BOUNDARY_FILES)


def _restore_consumer(
    consumer: StateConsumer | TransitionConsumer, args: Namespace
) -> StateConsumer | TransitionConsumer:
    if args.restore:
        consumer.restore(read_validated(consumer.spark, args.restore, schemas.STATES))
    return consumer


def _run_consumer(consumer: Consumer, args: Namespace) -> dict:
    consumer.run(
        open_topic(args.topic).subscribe(consumer.spark, args.batch_limit), args.every
    )
    return consumer.counts


def _write_result(result: DataFrame, output_dir: str | None, name: str) -> dict | None:
    if output_dir is None:
        result.show(truncate=False)
        return None
    return {name: write_with_metrics(result, output_dir, name)[1]["row_count"]}
