"""Entity resolution: group patient records that refer to the same person."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import trim_to_null
from wardflow.operators.blocks import link_to_first_in_block, canonicalize_spellings
from wardflow.operators.components import connected_components
from wardflow.operators.integrity import has_null
from wardflow.workspace import materialize

_TEXT_MATCH_FIELDS = ("last_name", "first_name", "date_of_birth")
_MATCH_FIELDS = (*_TEXT_MATCH_FIELDS, "room_id")
_MIN_MATCHING_FIELDS = 3


def identity_groups(patients: DataFrame) -> DataFrame:
    """Return each patient with their `group_id` (the group's smallest id) and `group_size`.

    Two records match if at least three of last name, first name, birth date and room are equal,
    ignoring case, accents and surrounding spaces. Null and blank values never match. Groups are
    the connected components of the match graph.
    """
    trimmed_columns = {name: trim_to_null(F.col(name)) for name in _TEXT_MATCH_FIELDS}
    records = patients.select("patient_id", *_MATCH_FIELDS).withColumns(trimmed_columns)
    records = materialize(canonicalize_spellings(records, _TEXT_MATCH_FIELDS))
    keys = [
        _blocking_key(fields)
        for fields in combinations(_MATCH_FIELDS, _MIN_MATCHING_FIELDS)
    ]
    matches = link_to_first_in_block(records, "patient_id", keys)
    groups = connected_components(matches).withColumnRenamed("node", "patient_id")
    return patients.join(groups, "patient_id", "left").select(
        "patient_id",
        F.coalesce("component", "patient_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _blocking_key(fields: tuple[str, ...]) -> Column:
    """Return a struct of `fields` with other match fields nulled, or null if a value is missing."""
    values = [
        F.when(F.lit(name in fields), F.col(name)).alias(name) for name in _MATCH_FIELDS
    ]
    return F.when(~has_null(fields), F.struct(*values))
