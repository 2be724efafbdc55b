"""Declarative pipelines: JSON stage lists, the job that runs them, and run reports."""
