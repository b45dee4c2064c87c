"""DataFrame → DataFrame operators: ingest, matchups, players, rankings, network, audit, sketches, graphs."""
