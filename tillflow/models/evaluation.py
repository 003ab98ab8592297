"""Time-based train/holdout split and logging of model evaluation metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.storage.tables import FolderStore

# Default cutoff: models are trained on data before this time and evaluated on the rest.
HOLDOUT_START = datetime(2025, 2, 24, tzinfo=UTC)
MODEL_QUALITY_TABLE = "model_quality"


def record_model_metrics(
    store: FolderStore, model_name: str, metrics: DataFrame
) -> None:
    """Unpivot the single-row ``metrics`` and append one row per metric to ``model_quality``."""
    numeric_metrics = metrics.select(
        *(F.col(name).cast("double") for name in metrics.columns)
    )
    metric_rows = numeric_metrics.unpivot(
        [], metrics.columns, "metric", "value"
    ).select(
        F.lit(model_name).alias("model"),
        "metric",
        "value",
        F.current_timestamp().alias("recorded_at"),
    )
    store.table(MODEL_QUALITY_TABLE).create(metric_rows.schema).write(metric_rows)
