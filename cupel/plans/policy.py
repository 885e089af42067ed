"""Validation policy for a lake."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.clock import RunClock
from cupel.operators.rules import Rule
from cupel.plans.lake import Lake
from cupel.sentiment.scorer import Scorer, with_sentiment
from cupel.sentiment.store import label_new_texts, with_stored_labels
from cupel.transactions import REVIEW_COL, transaction_rules

# Table metadata key for the validation parameters of the last run that appended to the table.
VALIDATION_PARAMS_KEY = "judged"


class PolicyChangedError(ValueError):
    """Raised when a run is resumed with a different policy. Run the silver stage to change policy."""


class ValidationContext(NamedTuple):
    """Rows with labels that are stable across actions and retries, plus their validation settings."""

    rows: DataFrame
    rules: Sequence[Rule]
    clock: RunClock
    terms: dict


@dataclass(frozen=True)
class Policy:
    """Configuration for jobs that write silver. Use the same policy for all jobs on a lake.

    Without a ``scorer`` all labels are null, unless ``keeps_labels`` preserves the input labels.
    ``rules`` returns the validation rules as of a given date. Columns in ``ignore`` are excluded
    from the deduplication key: by default a record that appears in two loads is kept twice, while
    ignoring the load timestamp keeps only its earliest occurrence. If ``max_invalid_share`` is set,
    any load exceeding it is held back entirely; this is only supported for full runs over bronze.
    """

    scorer: Scorer | None = None
    rules: Callable[[date], Sequence[Rule]] = transaction_rules
    ignore: Sequence[str] = ()
    max_invalid_share: float | None = None
    keeps_labels: bool = False

    def describe(self, today: date) -> dict:
        """Return a serialisable summary of the policy to store with a run's output."""
        return {
            "scorer": self.scorer and self.scorer.name,
            "rules": [rule.name for rule in self.rules(today)],
            "ignore": list(self.ignore),
            "max_invalid_share": self.max_invalid_share,
        }

    def judge(
        self,
        lake: Lake,
        df: DataFrame,
        clock: RunClock,
        resume_params: dict | None = None,
    ) -> ValidationContext:
        """Pin the labels, rules and clock used to validate ``df``.

        To resume an interrupted run, pass its validation parameters as ``resume_params``. With a
        different as-of date or a newer label, a row could be written to two layers or to none.
        """
        clock = RunClock.from_note(resume_params) if resume_params else clock
        params = clock.as_note() | {
            "policy": self.describe(clock.today),
            "labels": None,
        }
        if resume_params and resume_params["policy"] != params["policy"]:
            raise PolicyChangedError(
                f"finish the last run under its own policy: {resume_params['policy']}"
            )
        if self.scorer and not self.scorer.repeatable and REVIEW_COL in df.columns:
            store = lake.labels(self.scorer.name)
            label_run = (
                resume_params["labels"]
                if resume_params
                else label_new_texts(store, df, self.scorer).number
            )
            df, params["labels"] = with_stored_labels(df, store, label_run), label_run
        elif self.scorer or not self.keeps_labels:
            df = with_sentiment(df, self.scorer)
        return ValidationContext(df, self.rules(clock.today), clock, params)


DEFAULT_POLICY = Policy()
