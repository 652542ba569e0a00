"""Conversion models: features, MLlib pipelines, evaluation, bundles and scoring."""
