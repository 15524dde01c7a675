"""Player analytics: careers, leaderboards, entity resolution, the teammate graph, and batting and salary models."""
