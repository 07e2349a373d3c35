"""Stages for Spark ML pipelines."""
