"""The end-to-end pipeline, from landed feed responses and boundary downloads to region metrics."""

from pyspark.sql import DataFrame

from skytally.plans.boundaries import load_boundaries
from skytally.plans.transform import run_transform
from skytally.regions.airspace import Airspace
from skytally.sources.topics import FolderTopic, Topic
from skytally.streaming.consumer import StateConsumer
from skytally.streaming.producer import publish_responses


def run_feed(
    responses: DataFrame, downloads: DataFrame, folder: str, topic: Topic | None = None
) -> dict[str, int]:
    """Publish and consume new responses from the stream, then overwrite the transform outputs.

    Both streams checkpoint to `folder` and the batch stages overwrite their outputs, so rerunning the job
    recovers from an interruption at any point. Returns the counts from all stages.
    """
    spark = responses.sparkSession
    topic = topic or FolderTopic(f"{folder}/topic")
    published_count = publish_responses(responses, topic, f"{folder}/producer")

    consumer = StateConsumer(spark, f"{folder}/consumer")
    consumer.run(topic.subscribe(spark))

    airspace = Airspace.of_centres(
        load_boundaries(downloads, f"{folder}/boundaries", newest_only=True)
    )
    return {
        "published": published_count,
        **consumer.counts,
        **run_transform(consumer.result(), airspace, folder),
    }
