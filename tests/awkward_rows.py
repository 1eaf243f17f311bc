"""Schema-valid edge-case rows for every table. All names, lines and forecasts are synthetic test data."""

from __future__ import annotations

from matchcast.sources.schemas import BOX_COLUMNS
from tests.tables import at, make_game

A, B, C, D, IDLE, UNLISTED = range(90001, 90007)
HUGE_INT = 2**62
NAN = float("nan")

TEAMS = [
    (A, 'The "Quoted", Club', 900, "M"),
    (B, "  padded  ", 900, "M"),
    (C, None, 900, "M"),
    (D, "\U0001f3c0 beyond the basic plane", 900, "M"),
    (IDLE, "Ａ just below it", 900, "M"),
    (HUGE_INT, None, 900, "M"),
    (-7, "x" * 2000, 900, "M"),
    (90011, "Other gender", 900, "m"),
    (90012, "Other gender", 900, "m"),
    (90021, "Alone in a league without games", 901, "W"),
    (90031, "League folded", 902, "W"),
    (90032, "", 902, "W"),
    (90041, "Only guests play here", 903, "W"),
    (90042, "Only guests play here", 903, "W"),
]

REGULAR_RESULTS = [
    make_game(-3, A, 60, B, 50, None),
    *[make_game(5, B, 70, A, 65, "H")] * 70,
    *[make_game(5, B, 70, A, 65, " H", reported_at=at(900))] * 30,
    make_game(5, A, 71, B, 70, "A"),
    make_game(5, B, 72, A, 65, "h"),
    *[make_game(day, A, 60 + day, C, 61, "H") for day in range(6, 20)],
    make_game(20, C, 55, A, 55, "?"),
    make_game(21, C, 2, UNLISTED, 0, ""),
    make_game(133, HUGE_INT, 40, -7, 90, "A"),
    make_game(200, D, 80, UNLISTED, 70, gender="W"),
    make_game(4, A, 66, B, 64, season=2025),
    make_game(5, A, 66, B, 64, season=2025),
    make_game(30, 90011, 50, 90012, 49, gender="m", season=2025),
    make_game(1, 90031, 50, 90032, 40, league_id=902, gender="W", season=2019),
    make_game(1, UNLISTED, 50, A, 40, league_id=903, gender="W", season=2025),
]


def _make_update(
    update_id: int, change_type: str | None, *game_args, **overrides
) -> dict:
    return make_game(
        *game_args,
        update_id=9_000_000 + update_id,
        change_type=change_type,
        **overrides,
    )


RESULT_UPDATES = [
    *[_make_update(3, "upsert", 5, A, 99, B, 98, None, reported_at=at(1))] * 3,
    _make_update(2, "delete", 5, B, None, A, None, reported_at=at(50)),
    _make_update(4, "upsert", 5, B, None, A, 1),
    _make_update(6, "delete", 200, UNLISTED, None, D, None),
    _make_update(5, "upsert", 200, D, 81, UNLISTED, 70, reported_at=at(999)),
    _make_update(7, "delete", 77, A, 1, D, 0),
    _make_update(8, "upsert", 78, IDLE, 30, A, 20),
    _make_update(9, "upsert", 6, A, 66, C, 61, "H"),
    *[_make_update(10, "UPSERT", 7, C, 1, A, 0)] * 2,
    _make_update(11, None, 8, C, 1, A, 0),
]

_COUNTS = dict.fromkeys(BOX_COLUMNS, 10)
BOX_SCORES = [
    *[make_game(1, A, 60, B, 50, **_COUNTS)] * 2,
    make_game(2, A, 60, IDLE, 50, **{**_COUNTS, "l_pf": None}),
    make_game(3, C, 2, D, 0, **{**dict.fromkeys(BOX_COLUMNS, 0), "l_or": 5}),
    make_game(
        4,
        HUGE_INT,
        9,
        -7,
        8,
        **{**_COUNTS, "w_fga": 0, "w_to": 0, "w_fta": 25, "w_or": 11},
    ),
]

SIDED_GAMES = [
    *[(A, B, 50, 50)] * 3,
    (B, A, 61, 60),
    (A, UNLISTED, 70, 60),
    (UNLISTED, C, 70, 60),
    (D, A, None, 60),
    (D, B, None, None),
    (HUGE_INT, -7, 0, 0),
]

TEAM_CONFERENCES = [
    *[(900, 2024, A, "east")] * 3,
    (900, 2024, B, "EAST"),
    (900, 2024, C, " east"),
    (900, 2024, D, None),
    (900, 2024, UNLISTED, "Unknown"),
    (900, 2025, A, "east"),
    (900, 2025, B, "east"),
    (900, 2025, C, "Unknown"),
    (900, 2025, D, "never played"),
    (902, 2019, 90031, "only"),
    (902, 2019, 90032, "only"),
]

TOURNEY_SEEDS = [
    *[(900, 2025, "W01", A)] * 3,
    (900, 2025, "W02a", B),
    (900, 2025, "W02b", C),
    (900, 2025, "W02b", D),
    (900, 2025, "X01", UNLISTED),
    (900, 2025, "W02", IDLE),
    (900, 2025, "X02", HUGE_INT),
    (900, 2024, " y11B ", A),
    (900, 2024, "Y02 (2)", B),
    (900, 2024, None, C),
    (900, 2024, "Z٣", D),
    (900, 2024, "W12345678901a", IDLE),
    (900, 2024, "0b", UNLISTED),
    (900, 2024, "", -7),
]

TOURNEY_SLOTS = [
    (900, 2025, "W02", "W02a", "W02b"),
    (900, 2025, "R5W", "W01", "W02"),
    (900, 2025, "R4X1", "X01", "X02"),
    (900, 2025, "R4X2", "nobody", "nobody else"),
    (900, 2025, "R5X", "R4X1", "R4X2"),
    (900, 2025, "R6CH", "R5W", "R5X"),
    (901, 2025, "R6CH", "W01", "X01"),
]

TOURNEY_RESULTS = [
    make_game(136, A, 70, B, 60, game_id=900001, round_num=5),
    make_game(136, D, 70, C, 60, game_id=900002, round_num=None),
    make_game(137, IDLE, 70, A, 60, game_id=900003, round_num=7),
    make_game(138, UNLISTED, 70, A, 60, game_id=900004, round_num=6),
    make_game(138, HUGE_INT, 70, -7, 60, game_id=900005, round_num=6),
    make_game(136, B, 70, A, 60, game_id=900006, round_num=6, season=2025),
    make_game(136, A, 70, B, 60, game_id=900007, round_num=0, season=2017),
    make_game(
        136, 90012, 70, 90011, 60, game_id=900008, round_num=1, season=2025, gender="m"
    ),
]

GAME_FORECASTS = [
    *[
        (900001, "bold", 0.0),
        (900002, "bold", 1.0),
        (900003, "bold", NAN),
        (900004, "bold", None),
    ],
    *[
        (900001, "Bold", 0.1),
        (900002, "Bold", 0.3),
        (900003, "Bold", 0.5),
        (900004, "Bold", 0.7),
    ],
    *[
        (900001, "it's `flat`.", 0.5),
        (900002, "it's `flat`.", 0.5),
        (900006, "it's `flat`.", 0.5),
    ],
    *[
        (900007, "", 0.9),
        (900001, "label", 55.0),
        (900002, "label", -1.0),
        (999999, "unplayed", 0.0),
    ],
]

SUBMISSIONS = [
    *[
        (f"2025_{A}_{B}", pred, at(hour))
        for pred, hour in [(0.9, 1), (0.3, 2), (0.7, 2), (1.5, 3), (None, 4)]
    ],
    *[(f"2025_{B}_{C}", 0.7, at(1))] * 2,
    (f"2025_{A}_{C}", NAN, at(1)),
    (f"2025_{A}_{UNLISTED}", 0.0, at(1)),
    (f"2025_{A}_{HUGE_INT}", 1.0, at(1)),
    (f"2025_-7_{A}", 0.2, at(1)),
    (f"2025_{A}_90011", 0.2, at(1)),
    (f"2024_{A}_{B}", 0.8, at(1)),
    *[
        (invalid_id, 0.99, at(9))
        for invalid_id in [
            *[
                None,
                "",
                "__",
                f"2025_{B}_{A}",
                f"2025_{A}_{A}",
                f"2025_0{A}_{D}",
                f" 2025_{A}_{D}",
            ],
            *[
                f"2025_{A}_{D}\n",
                f"2025_+{A}_{D}",
                f"2025_{A}",
                f"2025_{A}_{D}_",
                "2025_١_٢",
            ],
            *[f"1234567890_{A}_{D}", f"2025_{A}_{'9' * 25}", "2025_1.0_2"],
        ]
    ],
]

# Intentionally malformed files.
_FILES = {
    "MTeams.csv": [
        'TeamName,"TeamID",LastD1Season',
        *[
            '"Comma, ""Quote""",1,2025',
            "  padded  ,2,NA",
            "NA,3,",
            '"",4,1',
            "Ærø \\ #,5,1",
            '"""""",6,1',
        ],
        *[
            "",
            'TeamName,"TeamID",LastD1Season',
            "short,7",
            "wide,8,1,1",
            "key, 9,1",
            "key,1234567890,1",
        ],
    ],
    "WTeams.csv": ["Gender,TeamID", "X,1", ",2", "X,1"],
    "MTourneySeeds.csv": [
        "TeamID,Seed,Season",
        "1,W01,2024",
        "1,W16b,2024",
        "2,TBD,2024",
        "3,,2024",
        "4,W02,NA",
    ],
    "WTourneySeeds.csv": ["Season,Seed,TeamID,Gender", "2024,X05,2,M", "2024,X09,1,W"],
    "MTourneyCompactResults.csv": [
        "LTeamID,WTeamID,Season,WLoc,WScore",
        *['1,2,2024,NA,"70"', '1,2,2024,NA,"70"', "4,3,2024,,-1", "1,2,2023, H,7.0"],
    ],
    "WTourneyCompactResults.csv": ["Season,wteamid,LTeamID", "2024,1,2"],
    "WTourneyDetailedResults.csv": [
        "Season,WTeamID,LTeamID,WAST,LFGM3,Gender",
        "2024,1,2,11,007,M",
    ],
    "MRegularSeasonDetailedResults.csv": ["Season,WTeamID,LTeamID"],
    "Conferences.csv": ["ConfAbbrev,Description", 'east,"East, Far"'],
    "wteams.CSV": ["TeamID", "1"],
    "notes.txt": ["x" * 100_000],
}
RAW_LINES = [
    *[
        (900, name, line_no, text)
        for name, lines in _FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ],
    (901, "MTeams.csv", 2, "1,Lost its header"),
    (901, "WTeams.csv", 1, "TeamID,TeamName"),
    (901, "WTeams.csv", 2, f'1,"{"long, " * 20_000}"'),
    (902, "notes.txt", 1, ""),
]

TABLES = {
    "teams": TEAMS,
    "regular_results": REGULAR_RESULTS,
    "result_updates": RESULT_UPDATES,
    "box_scores": BOX_SCORES,
    "sided_games": SIDED_GAMES,
    "team_conferences": TEAM_CONFERENCES,
    "tourney_seeds": TOURNEY_SEEDS,
    "tourney_slots": TOURNEY_SLOTS,
    "tourney_results": TOURNEY_RESULTS,
    "game_forecasts": GAME_FORECASTS,
    "submissions": SUBMISSIONS,
    "raw_lines": RAW_LINES,
}
