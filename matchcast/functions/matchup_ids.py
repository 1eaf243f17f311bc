"""Build, validate and parse matchup ids of the form ``<season>_<lower team id>_<higher team id>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions import as_column

MATCHUP_ID_PATTERN = r"\A[0-9]{1,9}_[0-9]{1,18}_[0-9]{1,18}\z"
ID_FIELDS = {"season": "int", "team1_id": "bigint", "team2_id": "bigint"}


def matchup_id(
    season: Column | str,
    team_a: Column | str = "team1_id",
    team_b: Column | str = "team2_id",
) -> Column:
    """Build the canonical matchup id for a season and two teams, regardless of team order."""
    return F.concat_ws("_", season, F.least(team_a, team_b), F.greatest(team_a, team_b))


def id_status(text: Column | str) -> Column:
    """Return an id's validation status: ``ok``, ``missing``, ``field_count`` or ``not_a_number``."""
    text = as_column(text)
    return (
        F.when(text.rlike(MATCHUP_ID_PATTERN), "ok")
        .when(text.isNull(), "missing")
        .when(F.size(F.split(text, "_")) != len(ID_FIELDS), "field_count")
        .otherwise("not_a_number")
    )


def parse_id_fields(text: Column | str) -> list[Column]:
    """Parse the first three fields of an id as numbers. Missing or unparseable fields are null."""
    parts = F.split(text, "_")
    return [
        F.get(parts, i).try_cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(ID_FIELDS.items())
    ]


def parse_matchup_id(text: Column | str, strict: bool = False) -> Column:
    """Parse an id into a struct of season and teams, in input order. Malformed ids give null, or raise if ``strict``."""
    text = as_column(text)
    parsed = F.when(text.rlike(MATCHUP_ID_PATTERN), F.struct(*parse_id_fields(text)))
    return (
        parsed.otherwise(
            F.raise_error(F.format_string("Malformed matchup id: %s", text))
        )
        if strict
        else parsed
    )
