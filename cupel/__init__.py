"""Data quality and reporting on PySpark: load, validate, quarantine, deduplicate, report."""

from cupel.clock import RunClock
from cupel.operators.metrics import quality_metrics
from cupel.operators.rules import Rule
from cupel.operators.validation import split
from cupel.plans.bronze import ingest
from cupel.plans.gold import build_gold
from cupel.plans.lake import Lake
from cupel.plans.policy import Policy
from cupel.plans.run import resume, run_increment, run_stages
from cupel.plans.silver import promote
from cupel.plans.summary import summarize

__all__ = [
    "Lake",
    "Policy",
    "Rule",
    "RunClock",
    "build_gold",
    "ingest",
    "promote",
    "quality_metrics",
    "resume",
    "run_increment",
    "run_stages",
    "split",
    "summarize",
]
