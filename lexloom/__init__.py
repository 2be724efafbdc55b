"""Text analytics on Spark: declarative annotation stages, models stored as tables, and run reports."""

from lexloom.models.store import ModelStore
from lexloom.operators.base import annotate
from lexloom.plans.stage_lists import Catalogue, StageList
from lexloom.sources.files import read_table, write_table

__all__ = [
    "Catalogue",
    "ModelStore",
    "StageList",
    "annotate",
    "read_table",
    "write_table",
]
