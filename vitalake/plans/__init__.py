"""Pipelines that span multiple layers of the lake."""
