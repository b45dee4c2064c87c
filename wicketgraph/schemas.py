"""Declared schemas of the tables the package reads and writes."""

# Column order of the flat delivery table.
DELIVERY_COLUMNS = [
    "match_id", "match_date", "venue", "city", "season", "batting_team", "over",
    "batter", "bowler", "runs_batter", "runs_extras", "runs_total", "is_wicket",
    "wicket_type", "player_out", "is_noball", "is_wide",
]

DELIVERIES_DDL = (
    "match_id string, match_date string, venue string, city string, season string, "
    "batting_team string, over bigint, batter string, bowler string, "
    "runs_batter bigint, runs_extras bigint, runs_total bigint, is_wicket boolean, "
    "wicket_type string, player_out string, is_noball boolean, is_wide boolean"
)

# Raw match files as received: one JSON document per row.
MATCH_DOCS_DDL = "doc_id bigint, source string, arrived timestamp, body string"

MATCH_ARCHIVES_DDL = "archive_id bigint, source string, body string"

REPORT_FILES_DDL = "name string, body string"

# Pair table: one row per (batter, bowler) over legal balls, additive measures only,
# so careers, vertices, degrees and totals can all be rolled up from it.
PAIR_TOTALS_DDL = (
    "src string, dst string, runs_scored bigint, runs_counted bigint, balls_faced bigint, "
    "dismissals bigint, wicket_balls bigint, dot_balls bigint, fours bigint, sixes bigint"
)

# Element layouts of the four JSON reports.
PLAYERS_REPORT_DDL = "id string, pagerank double, type string, career_runs bigint, wickets bigint"
EDGES_REPORT_DDL = (
    "source string, target string, runs bigint, balls bigint, dismissals bigint, "
    "dominance double, strike_rate double, dot_balls bigint, fours bigint, sixes bigint"
)
ASYMMETRIC_REPORT_DDL = (
    "batter string, bowler string, runs bigint, balls bigint, dismissals bigint, "
    "dominance double, strike_rate double, bowler_career_wickets bigint"
)
METRICS_REPORT_DDL = (
    "total_players bigint, total_interactions bigint, total_deliveries_analyzed bigint, "
    "top_players_by_pagerank array<struct<player:string,score:double>>, "
    "most_active_batters array<struct<player:string,bowlers_faced:bigint>>, "
    "most_active_bowlers array<struct<player:string,batters_bowled_to:bigint>>"
)

REPORT_NAMES = ["players.json", "edges.json", "metrics.json", "asymmetric_matchups.json"]
