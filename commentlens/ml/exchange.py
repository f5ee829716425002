"""Exporting and loading models."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def export_model(model: PipelineModel, path: str) -> str:
    """Save the model with its text feature stages and label names, and return ``path``.

    The path must not already exist, so a model that running jobs may be using is never overwritten.
    """
    model.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load an exported model."""
    return PipelineModel.load(path)
