"""Schema definitions for the input tables."""

# Box-score stats: field goals, three-pointers and free throws made and attempted, offensive and defensive
# rebounds, assists, turnovers, steals, blocks and fouls.
BOX_COUNTS = [
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "or",
    "dr",
    "ast",
    "to",
    "stl",
    "blk",
    "pf",
]
BOX_COLUMNS = [f"{side}_{stat}" for side in "wl" for stat in BOX_COUNTS]

_GAME = (
    "league_id bigint, gender string, season int, day_num int, w_team_id bigint, w_score int, "
    "l_team_id bigint, l_score int, w_loc string, num_ot int"
)

SCHEMAS = {
    "teams": "team_id bigint, team_name string, league_id bigint, gender string, first_season int, last_season int",
    "regular_results": f"{_GAME}, reported_at timestamp",
    "result_updates": f"update_id bigint, change_type string, {_GAME}, reported_at timestamp",
    "box_scores": ", ".join([_GAME, *(f"{column} int" for column in BOX_COLUMNS)]),
    "sided_games": "team1_id bigint, team2_id bigint, team1_score int, team2_score int",
    "team_conferences": "league_id bigint, season int, team_id bigint, conf_abbrev string",
    "tourney_seeds": "league_id bigint, season int, seed_code string, team_id bigint",
    "tourney_slots": "league_id bigint, season int, slot_code string, strong_seed string, weak_seed string",
    "tourney_results": f"game_id bigint, {_GAME}, round_num int, reported_at timestamp",
    "game_forecasts": "game_id bigint, model_name string, pred double",
    "submissions": "matchup_id string, pred double, uploaded_at timestamp",
    "raw_lines": "drop_id bigint, file_name string, line_no int, line_text string",
}
