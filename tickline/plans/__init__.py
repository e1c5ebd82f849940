"""Whole jobs: table upkeep, the bar load and command-line reports."""
