"""The jobs: reports, checks, lookups, replays, graphs, models and table changes."""
