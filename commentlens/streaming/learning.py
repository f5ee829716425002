"""Online training of the sentiment model from a topic of labelled comments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from commentlens.functions.polarity import LABELS
from commentlens.ml.exchange import load_model
from commentlens.ml.online import LearningModel
from commentlens.ml.sentiment import predict
from commentlens.operators import messages as M
from commentlens.operators.calibration import validate_labels
from commentlens.operators.common import cached
from commentlens.sources.commits import Commit, Sink
from commentlens.streaming.runner import Job, Schedule, start


def start_online_training(
    messages: DataFrame, model: LearningModel, quarantine: Sink, schedule: Schedule
) -> Job:
    """Train on each micro-batch of messages with ``comment`` and ``sentiment`` fields, as produced by CSV ingest.

    Messages that cannot be parsed, or lack a comment or one of the three labels, are quarantined. A run that
    finishes or is stopped cleanly saves a model ``version``, even if it received no input.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
        labelled = validate_labels(M.decode_json_fields(batch, "comment", "sentiment"))
        with cached(M.mark_rejected(labelled, "learn", col("problem"))) as examples:
            return {
                "learnt": model.learn(M.filter_accepted(examples), commit),
                "rejected": quarantine.write(M.rejected(examples), commit),
            }

    return start(
        "learning",
        messages,
        process_batch,
        schedule,
        at_end=lambda: {"version": model.save_version().number},
    )


def predict_by_version(examples: DataFrame, model: LearningModel) -> DataFrame:
    """Return one row per example and saved model ``version``, with ``n_learnt``, ``predicted`` and ``confidence``."""
    confidence = greatest(*(f"p_{label}" for label in LABELS))
    predictions = [
        predict(examples, load_model(path)).withColumns(
            {
                "version": lit(version),
                "n_learnt": lit(n_learnt).cast("long"),
                "confidence": confidence,
            }
        )
        for version, n_learnt, path in model.versions()
    ]
    if not predictions:
        raise ValueError("the model has no saved version yet")
    return reduce(DataFrame.union, predictions)
