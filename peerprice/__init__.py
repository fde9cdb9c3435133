"""Peer price benchmarking and anomaly flagging for travel listings, on Apache Spark."""

from peerprice.config import FlagRules, MatchRules, Settings

__all__ = ["FlagRules", "MatchRules", "Settings"]
