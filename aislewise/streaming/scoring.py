"""Score streaming events to monitor a model's coverage and fit as traffic changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.actions import DEFAULT_WEIGHTS, EventWeights
from aislewise.operators.ratings import with_event_rating
from aislewise.operators.sizing import bounded_tasks
from aislewise.recommender.model import FactorModel
from aislewise.sources.streams import BATCH_BYTES_PER_CORE
from aislewise.streaming.batches import start

# Once joined to its visitor's vector, an event is about twenty times its size on disk.
EVENT_BYTES_PER_TASK = 8 * 2**20


def start_event_scoring_stream(
    events: DataFrame,
    model: FactorModel,
    location: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
    weights: EventWeights = DEFAULT_WEIGHTS,
) -> StreamingQuery:
    """Append each event, with its weight and prediction (null if unscored), to a Parquet sink.

    Spark's file sink logs its committed files, so readers see each event exactly once.
    """
    rated_df = with_event_rating(
        events.select("ts_ms", "visitorid", "event", "itemid"), weights
    )
    scored_df = model.predict(rated_df, keep_unscored=True)
    spark = events.sparkSession
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    with bounded_tasks(spark, max_batch_bytes // EVENT_BYTES_PER_TASK):
        return start(
            scored_df.writeStream.format("parquet").option("path", location),
            checkpoint_location,
            trigger_interval,
        )
