"""Operators that transform raw hourly pageview logs into time series, charts and audits."""
