"""Follower graph operators, from edge parsing to ranking, communities and audience analysis."""
