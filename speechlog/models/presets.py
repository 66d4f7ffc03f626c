"""Clustering users' speed, pitch and volume settings into presets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from speechlog.functions.settings import FACTOR_RANGE, VOLUME_RANGE, controls_in_range
from speechlog.operators.events import deduplicate_events
from speechlog.plans.ordered import top_ranked
from speechlog.sources.workspace import materialize

# Each control is scaled by its slider range so that all three features have equal weight.
_SPANS = {
    "speed": FACTOR_RANGE[1] - FACTOR_RANGE[0],
    "pitch": FACTOR_RANGE[1] - FACTOR_RANGE[0],
    "volume": VOLUME_RANGE[1] - VOLUME_RANGE[0],
}


def cluster_control_presets(
    events: DataFrame, num_presets: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return each distinct valid setting with its request count, nearest ``preset`` and centroid.

    Sliders have few positions, so k-means runs on distinct settings weighted by request count
    rather than on events. Keeping the best of ``num_runs`` fits guards against poor initialization.
    """
    valid_events = events.filter(controls_in_range(*map(col, _SPANS)))
    setting_counts = materialize(
        deduplicate_events(valid_events, *_SPANS)
        .groupBy(*_SPANS)
        .agg(count("*").alias("requests"))
        .sortWithinPartitions(*_SPANS)
    )
    if setting_counts.count() <= num_presets:
        singleton_centroids = {
            f"preset_{name}": col(name).cast("double") for name in _SPANS
        }
        ranked = top_ranked(setting_counts, list(_SPANS), num_presets).withColumn(
            "preset", col("rank") - 1
        )
        return ranked.withColumns(singleton_centroids).drop("rank")

    scaled_features = array(*[col(name) / span for name, span in _SPANS.items()])
    points = setting_counts.withColumn("features", array_to_vector(scaled_features))
    estimator = KMeans(
        k=num_presets,
        weightCol="requests",
        predictionCol="preset",
        initSteps=num_presets - 1,
        maxIter=100,
    )
    models = [estimator.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = {
        f"preset_{name}": lit([float(value * span) for value in coordinates])[
            col("preset")
        ]
        for (name, span), coordinates in zip(
            _SPANS.items(), zip(*best_model.clusterCenters())
        )
    }
    return best_model.transform(points).withColumns(centroids).drop("features")
