"""Prediction of resident turnout at events."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    sqrt,
    stddev,
    weekday,
    zeroifnull,
)

from estate_analytics.functions.keys import match_key
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.plans.predictions.features import (
    to_feature_vector,
    linear_score,
    with_target_encoding,
)
from estate_analytics.sources.workspace import materialize

PRIOR_EVENTS = 2


def predict_turnout(
    event: DataFrame,
    attendee: DataFrame,
    person: DataFrame,
    apartment: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict the attendee count of each event on or after ``cutoff``, training on earlier events.

    Fits a ridge regression on the target-encoded event name, a weekend flag and the number of residents in the
    organiser's building. The label is log-transformed, which makes these effects additive and keeps rare large
    events from skewing the predictions for typical ones.
    """
    events = materialize(_build_event_features(event, attendee, person, apartment))
    is_before_cutoff = col("event_date") < cutoff
    label_mean, label_stddev = (
        events.filter(is_before_cutoff).agg(avg("label"), stddev("label")).first()
    )
    score = lit(label_mean or 0.0)
    encoded_events = with_target_encoding(
        events,
        events.filter(is_before_cutoff),
        ["name"],
        "name_draw",
        prior=score,
        weight=PRIOR_EVENTS,
    )
    if label_stddev:
        is_weekend = weekday("event_date") >= 5
        inv_sqrt_residents = zeroifnull(1 / sqrt("neighbours"))
        features = [
            col("name_draw"),
            is_weekend,
            inv_sqrt_residents,
            isnull("neighbours"),
        ]
        training_data = encoded_events.filter(is_before_cutoff).select(
            to_feature_vector(features), "label"
        )
        score = linear_score(
            features,
            LinearRegression(regParam=0.001, solver="normal").fit(training_data),
        )
    prediction = greatest(expm1(score), lit(0.0)).alias("predicted_attendees")
    return encoded_events.filter(~is_before_cutoff).select(
        "event_id", "attendees", prediction
    )


def _build_event_features(
    event: DataFrame, attendee: DataFrame, person: DataFrame, apartment: DataFrame
) -> DataFrame:
    known_attendees = facts.filter_known_persons(
        facts.get_distinct_attendee_pairs(attendee), person
    )
    turnout = known_attendees.groupBy("event_key").agg(count("*").alias("attendees"))
    residents = facts.join_resident_apartments(person, apartment).selectExpr(
        "person_id AS organizer_id", "building_id"
    )
    organizers = lookup_join(
        residents,
        residents.groupBy("building_id").agg(count("*").alias("neighbours")),
        "building_id",
    )
    dated_events = (
        facts.normalize_events(event)
        .filter("event_date IS NOT NULL")
        .join(turnout, "event_key", "left")
    )
    attendee_count = zeroifnull("attendees")
    return lookup_join(dated_events, organizers, "organizer_id", "left").select(
        "event_id",
        "event_date",
        match_key("event_name").alias("name"),
        "neighbours",
        attendee_count.alias("attendees"),
        log1p(attendee_count).alias("label"),
    )
