SELECT * FROM ${refreshed_standings}
