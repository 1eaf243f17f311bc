"""File names, headers and column types for the CSV files in a delivery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Box-score stat headers. Each is prefixed with W for the winner and L for the loser.
_BOX_HEADERS = [
    "FGM",
    "FGA",
    "FGM3",
    "FGA3",
    "FTM",
    "FTA",
    "OR",
    "DR",
    "Ast",
    "TO",
    "Stl",
    "Blk",
    "PF",
]
_BOX_COLUMNS = {
    side + stat: (f"{side}_{stat}".lower(), "int")
    for side in "WL"
    for stat in _BOX_HEADERS
}

# Maps each CSV header to its column name and data type.
COLUMNS = {
    "Season": ("season", "int"),
    "DayNum": ("day_num", "int"),
    "WTeamID": ("w_team_id", "bigint"),
    "WScore": ("w_score", "int"),
    "LTeamID": ("l_team_id", "bigint"),
    "LScore": ("l_score", "int"),
    "WLoc": ("w_loc", "string"),
    "NumOT": ("num_ot", "int"),
    **_BOX_COLUMNS,
    "TeamID": ("team_id", "bigint"),
    "TeamName": ("team_name", "string"),
    "FirstD1Season": ("first_season", "int"),
    "LastD1Season": ("last_season", "int"),
    "TeamNameSpelling": ("spelling", "string"),
    "Seed": ("seed_code", "string"),
    "Slot": ("slot_code", "string"),
    "StrongSeed": ("strong_seed", "string"),
    "WeakSeed": ("weak_seed", "string"),
    "GameRound": ("round_num", "int"),
    "GameSlot": ("game_slot", "string"),
    "EarlyDayNum": ("early_day_num", "int"),
    "LateDayNum": ("late_day_num", "int"),
    "DayZero": ("day_zero", "string"),
    "RegionW": ("region_w", "string"),
    "RegionX": ("region_x", "string"),
    "RegionY": ("region_y", "string"),
    "RegionZ": ("region_z", "string"),
    "ConfAbbrev": ("conf_abbrev", "string"),
    "Description": ("description", "string"),
    "SecondaryTourney": ("secondary_tourney", "string"),
    "CRType": ("game_type", "string"),
    "CityID": ("city_id", "bigint"),
    "City": ("city", "string"),
    "State": ("state", "string"),
    "FirstDayNum": ("first_day_num", "int"),
    "LastDayNum": ("last_day_num", "int"),
    "CoachName": ("coach_name", "string"),
    "RankingDayNum": ("ranking_day_num", "int"),
    "SystemName": ("system_name", "string"),
    "OrdinalRank": ("ordinal_rank", "int"),
    "ID": ("matchup_id", "string"),
    "Pred": ("pred", "double"),
}

# A line can only be loaded if it has a value for each of these keys that its layout includes.
KEY_HEADERS = ("Season", "TeamID", "WTeamID", "LTeamID")

COMPACT_HEADERS = (
    "Season",
    "DayNum",
    "WTeamID",
    "WScore",
    "LTeamID",
    "LScore",
    "WLoc",
    "NumOT",
)
DETAILED_HEADERS = (*COMPACT_HEADERS, *_BOX_COLUMNS)


@dataclass(frozen=True)
class Layout:
    """Column layout shared by a family of files named ``<prefix><family>.csv``."""

    family: str
    headers: tuple[str, ...]
    prefixes: tuple[str, ...] = ("M", "W")

    @property
    def file_names(self) -> list[str]:
        return [f"{prefix}{self.family}.csv" for prefix in self.prefixes]

    @property
    def columns(self) -> list[str]:
        return [COLUMNS[header][0] for header in self.headers]

    @property
    def key_headers(self) -> list[str]:
        return [header for header in self.headers if header in KEY_HEADERS]


# Layouts for all file families that a delivery may contain.
LAYOUTS = {
    layout.family: layout
    for layout in [
        Layout("RegularSeasonCompactResults", COMPACT_HEADERS),
        Layout("RegularSeasonDetailedResults", DETAILED_HEADERS),
        Layout("TourneyCompactResults", COMPACT_HEADERS),
        Layout("TourneyDetailedResults", DETAILED_HEADERS),
        Layout("TourneySeeds", ("Season", "Seed", "TeamID")),
        Layout("TourneySlots", ("Season", "Slot", "StrongSeed", "WeakSeed")),
        Layout(
            "Seasons", ("Season", "DayZero", "RegionW", "RegionX", "RegionY", "RegionZ")
        ),
        Layout("Teams", ("TeamID", "TeamName", "FirstD1Season", "LastD1Season")),
        Layout("TeamSpellings", ("TeamNameSpelling", "TeamID")),
        Layout("TeamConferences", ("Season", "TeamID", "ConfAbbrev")),
        Layout(
            "ConferenceTourneyGames",
            ("ConfAbbrev", "Season", "DayNum", "WTeamID", "LTeamID"),
        ),
        Layout(
            "GameCities", ("Season", "DayNum", "WTeamID", "LTeamID", "CRType", "CityID")
        ),
        Layout(
            "SecondaryTourneyCompactResults", (*COMPACT_HEADERS, "SecondaryTourney")
        ),
        Layout("SecondaryTourneyTeams", ("Season", "SecondaryTourney", "TeamID")),
        Layout(
            "TourneySeedRoundSlots",
            ("Seed", "GameRound", "GameSlot", "EarlyDayNum", "LateDayNum"),
            ("M",),
        ),
        Layout(
            "TeamCoaches",
            ("Season", "TeamID", "FirstDayNum", "LastDayNum", "CoachName"),
            ("M",),
        ),
        Layout(
            "Ordinals",
            ("Season", "RankingDayNum", "SystemName", "TeamID", "OrdinalRank"),
            ("M",),
        ),
        Layout("Cities", ("CityID", "City", "State"), ("",)),
        Layout("Conferences", ("ConfAbbrev", "Description"), ("",)),
        Layout("SampleSubmissionStage1", ("ID", "Pred"), ("",)),
        Layout("SampleSubmissionStage2", ("ID", "Pred"), ("",)),
        Layout("SeedBenchmarkStage1", ("ID", "Pred"), ("",)),
    ]
}

RESULT_FAMILIES = (
    "RegularSeasonCompactResults",
    "RegularSeasonDetailedResults",
    "TourneyCompactResults",
    "TourneyDetailedResults",
)
EXPECTED_FILES = [name for layout in LAYOUTS.values() for name in layout.file_names]

# Minimum set of files needed to analyze a delivery.
REQUIRED_FILES = [
    "MRegularSeasonDetailedResults.csv",
    "MTourneyCompactResults.csv",
    "MTourneySeeds.csv",
    "MTeams.csv",
]


def normalize_file_name(file_name: str, tags: Sequence[str] = ()) -> str:
    """Strip the publisher tag from a file name: with tag ``ABC``, ``MABCTeams.csv`` becomes ``MTeams.csv``."""
    candidates = (
        file_name[:1] + file_name[1:].removeprefix(tag) for tag in ["", *tags]
    )
    return next((name for name in candidates if name in EXPECTED_FILES), file_name)
