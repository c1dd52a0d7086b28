"""Profit and loss of affiliate traffic, computed on Spark."""

from leadledger.rules import DEFAULT_RULES, CountryLabels, Rules
from leadledger.sources.tables import Sources

__all__ = ["DEFAULT_RULES", "CountryLabels", "Rules", "Sources"]
