"""DataFrame transformations over feed lines, mentions and leaderboards."""
