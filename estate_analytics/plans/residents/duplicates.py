"""Detect registrations that likely belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from estate_analytics.functions.keys import match_key
from estate_analytics.functions.parsing import is_valid_phone
from estate_analytics.operators.graph import connected_components, assign_group_ids
from estate_analytics.operators.integrity import find_duplicate_values
from estate_analytics.operators.joins import lookup_join, tiled_join, union_all
from estate_analytics.operators.similarity import find_similar_texts
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

# Placeholder values that the office enters when a resident provides no SSN or phone number.
PLACEHOLDER_SSN = "000-00-0000"
PLACEHOLDER_PHONE = "999-000-0000"


def find_linked_registrations(person: DataFrame) -> DataFrame:
    """Group people who are transitively linked by shared SSNs or valid phone numbers.

    ``group_id`` is the minimum ``person_id`` in the group. Each record is linked only to the first record with the
    same value, which gives the same connected components as linking all pairs but needs only one edge per person.
    """
    ssn, phone = match_key("ssn"), col("phone")
    identifiers = person.select(
        "person_id",
        when(~ssn.isin("", PLACEHOLDER_SSN), ssn).alias("ssn"),
        when(is_valid_phone(phone) & (phone != PLACEHOLDER_PHONE), phone).alias(
            "phone"
        ),
    )
    edges = union_all(
        find_duplicate_values(identifiers, column, "person_id").selectExpr(
            "person_id AS a", "first_id AS b"
        )
        for column in ("ssn", "phone")
    )
    components = connected_components(edges.filter("a != b")).withColumnRenamed(
        "node", "person_id"
    )
    return assign_group_ids(person, components, "person_id", "component")


def find_similar_names(
    person: DataFrame, apartment: DataFrame, building: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return all pairs of residents in the same building whose names are within edit distance ``max_edits``.

    Distinct names are compared once per building, and the matches are then joined back to the residents.
    """
    valid_residents = lookup_join(
        facts.join_resident_apartments(person, apartment),
        building,
        "building_id",
        "left_semi",
    )
    normalized = valid_residents.select(
        "building_id",
        match_key("person_name").alias("name"),
        struct("person_id", "apartment_key"),
    )
    residents = materialize(
        normalized.toDF("building_id", "name", "bearer").filter("name != ''")
    )
    duplicate_names = (
        residents.groupBy("building_id", "name").count().filter("count > 1")
    )
    matches = find_similar_texts(
        residents, "building_id", "name", max_edits
    ).unionByName(
        duplicate_names.selectExpr(
            "building_id", "name AS text_a", "name AS text_b", "0 AS distance"
        )
    )
    left_matches = materialize(
        lookup_join(
            residents.toDF("building_id", "text_a", "a"),
            matches,
            ["building_id", "text_a"],
        )
    )
    pairs = tiled_join(
        left_matches,
        residents.toDF("building_id", "text_b", "b"),
        ["building_id", "text_b"],
    )
    return pairs.filter("distance > 0 OR a.person_id < b.person_id").selectExpr(
        "least(a.person_id, b.person_id) AS person_a",
        "greatest(a.person_id, b.person_id) AS person_b",
        "building_id",
        "distance",
        "a.apartment_key = b.apartment_key AS same_apartment",
    )
