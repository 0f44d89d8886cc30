"""Predict which bookings will be lost to a no-show or a cancellation.

A single regression across all venues covers weekday, time of day and party size. A log-odds shift is then fitted per
booking channel and, after that, per venue, with shrinkage towards zero for groups with few bookings. The shifts are
stored as tables, so the model scales to any number of channels and venues.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.numbers import cast_money, total
from menuledger.functions.times import DAYPART_ENDS, WEEKDAYS, day_number, daypart
from menuledger.models import logistic
from menuledger.operators.bookings import IS_LOST
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.sinks.files import read_output
from menuledger.sinks.runs import Run, latest_run_folder
from menuledger.workspace import store


class _GroupEffect(NamedTuple):
    key: str
    key_type: str
    # Prior standard deviation of the effect across groups, in log-odds.
    usual_size: float

    @property
    def schema(self) -> str:
        return f"{self.key} {self.key_type}, shift double"


_GROUP_EFFECTS = {
    "channel_shifts": _GroupEffect("channel", "string", 1.0),
    "venue_shifts": _GroupEffect("site_id", "bigint", 0.3),
}
_CHANNEL = "coalesce(booking_source, '')"
_BOOKING_ATTRIBUTES = {
    "day_no": f"coalesce({day_number('booking_datetime')}, 0)",
    "part_of_day": f"coalesce({daypart('booking_datetime')}, '')",
    "party": "greatest(coalesce(covers, 0), 0)",
}
_FEATURES = {
    "log of party size": "ln(greatest(party, 1))",
    "party size unknown": "party = 0",
    **{name: f"day_no = {number}" for number, name in enumerate(WEEKDAYS, 1)},
    **{name: f"part_of_day = '{name}'" for name in DAYPART_ENDS},
}


def label_booking_outcomes(bookings: DataFrame) -> DataFrame:
    """Return the deduplicated bookings that have a timestamp, labelled with a ``lost`` flag."""
    return (
        with_columns(bookings.filter("booking_datetime IS NOT NULL"), lost=IS_LOST)
        .drop("status")
        .distinct()
    )


def _fit_log_odds_shifts(counts_df: DataFrame, effect: _GroupEffect) -> DataFrame:
    """Estimate each group's shift as the log ratio of its observed odds of loss to the odds predicted by ``log_odds``.

    Observed counts are smoothed with pseudo-counts at the predicted rate, sized by the effect's prior variance.
    """
    expected_losses = total(
        cast_money(f"bookings * {logistic.sigmoid_expr('log_odds')}")
    )
    group_stats_df = aggregate(
        counts_df,
        [effect.key],
        losses="sum(IF(lost, bookings, 0))",
        arrivals="sum(IF(lost, 0, bookings))",
        rate=f"least(greatest(CAST({expected_losses} AS double) / sum(bookings), 1e-9), 1 - 1e-9)",
    )
    prior_variance = f"{effect.usual_size**2!r}D"
    shift_expr = f"log1p({prior_variance} * losses * (1 - rate)) - log1p({prior_variance} * arrivals * rate)"
    return group_stats_df.selectExpr(effect.key, f"{shift_expr} AS shift")


def _apply_shifts(df: DataFrame, shifts_df: DataFrame) -> DataFrame:
    return with_columns(
        skew_safe_join(df, shifts_df, shifts_df.columns[:1]),
        log_odds="log_odds + coalesce(shift, 0)",
    ).drop("shift")


@dataclass(frozen=True)
class NoShowModel:
    """A fitted no-show model, persisted in a run folder."""

    coefficients: dict[str, float]
    shifts: list[DataFrame]

    @classmethod
    def train(cls, training_df: DataFrame, run: Run) -> NoShowModel:
        """Fit on :func:`label_booking_outcomes` rows, aggregated by feature values, and save the model to the run."""
        features_df = with_columns(training_df, channel=_CHANNEL, **_BOOKING_ATTRIBUTES)
        counts_df = store(
            aggregate(
                features_df,
                ["site_id", "channel", *_BOOKING_ATTRIBUTES, "lost"],
                bookings="count(1)",
            ),
            "cells",
        )
        examples_df = aggregate(
            counts_df,
            list(_BOOKING_ATTRIBUTES),
            alike="sum(bookings)",
            losses="sum(IF(lost, bookings, 0))",
        )
        coefficients = logistic.fit(
            store(examples_df, "booking-kinds"),
            _FEATURES,
            "losses / alike",
            weight="alike",
        )
        logistic.save_parameters(counts_df.sparkSession, coefficients, run)

        predictions_df = with_columns(
            counts_df, log_odds=logistic.log_odds_expr(_FEATURES, coefficients)
        )
        shifts = []
        for name, effect in _GROUP_EFFECTS.items():
            run.write(name, _fit_log_odds_shifts(predictions_df, effect), "parquet")
            shifts.append(run.read(name, effect.schema, "parquet"))
            predictions_df = _apply_shifts(predictions_df, shifts[-1])
        return cls(coefficients, shifts)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> NoShowModel:
        """Load the most recently trained model from an output folder."""
        folder = latest_run_folder(spark, output)
        shifts = [
            read_output(spark, f"{folder}/{name}", effect.schema, "parquet")
            for name, effect in _GROUP_EFFECTS.items()
        ]
        return cls(logistic.load_parameters(spark, folder), shifts)

    def score(self, bookings: DataFrame) -> DataFrame:
        """Add each booking's ``probability`` of being lost. Unknown values and new venues fall back to the baseline."""
        scored_df = with_columns(
            bookings,
            channel=_CHANNEL,
            **_BOOKING_ATTRIBUTES,
            log_odds=logistic.log_odds_expr(_FEATURES, self.coefficients),
        )
        for shifts_df in self.shifts:
            scored_df = _apply_shifts(scored_df, shifts_df)
        return scored_df.selectExpr(
            *bookings.columns, f"{logistic.sigmoid_expr('log_odds')} AS probability"
        )


def train_and_test(
    bookings: DataFrame, test_from: date, output: str, **reports: DataFrame
) -> DataFrame:
    """Train on the bookings before ``test_from`` and score the rest.

    Writes the model, its ``quality`` metrics and any ``reports`` on the input to a run under ``output``.
    """
    labelled_df = store(label_booking_outcomes(bookings), "booking-outcomes")
    is_training = f"booking_datetime < TIMESTAMP_NTZ '{test_from.isoformat()}'"
    with Run(bookings.sparkSession, output) as run:
        run.write_all(reports, "json")
        scored_df = store(
            NoShowModel.train(labelled_df.filter(is_training), run).score(
                labelled_df.filter(f"NOT {is_training}")
            ),
            "scores",
        )
        run.write(
            "quality",
            logistic.evaluate_predictions(
                with_columns(scored_df, label="'lost'"), "lost"
            ),
            "json",
        )
        return scored_df
