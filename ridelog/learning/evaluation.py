"""The train/test cutoff and reporting of model evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ridelog.model import Changes
from ridelog.store import Store

log = logging.getLogger(__name__)

# By default, models are trained on sessions before this date.
CUTOFF = date(2021, 3, 1)


def publish(
    store: Store,
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Save and return a model's `predictions`; save and log its `quality` metrics."""
    model_store = store.aside(model_name)
    run = model_store.commit("latest", Changes(results={"predictions": predictions}))
    saved = run.result("predictions")
    metrics = model_store.commit(
        "latest", Changes(results={"quality": evaluate(saved)})
    ).result("quality")
    log.info("%s: %s", model_name, metrics.first().asDict())
    return saved
