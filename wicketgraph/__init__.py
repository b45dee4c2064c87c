"""Ball-by-ball match analytics on Spark.

The package turns raw match files (nested JSON) into a flat table of
deliveries, sets malformed matches aside, and analyses the table as a
batter-to-bowler graph: matchup statistics, career totals, degree
centrality, leaderboards, reports and the subgraph a network view draws.

Every operator is a function from DataFrames to a DataFrame built from
Spark built-ins, so plans stay inside Catalyst and whole-stage codegen.
The caller owns the SparkSession.
"""
