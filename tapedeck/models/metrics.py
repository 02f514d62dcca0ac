"""Track each model's evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from tapedeck.session import create_small_df
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.tables import Table

logger = logging.getLogger(__name__)

METRICS_SCHEMA = "model string, measured_at timestamp, metric string, value double"


def metrics_table(warehouse: Warehouse) -> Table:
    return warehouse.table("model_metrics", METRICS_SCHEMA)


def record_metrics(
    warehouse: Warehouse, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and append them to :func:`metrics_table`."""
    logger.info("Model %s: %s", model, dict(metrics))
    now = datetime.now(UTC)
    rows = [(model, now, name, value) for name, value in metrics.items()]
    metrics_table(warehouse).append(
        create_small_df(warehouse.spark, rows, METRICS_SCHEMA)
    )
