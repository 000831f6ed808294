"""Execution planning: size measurement, shuffle partition counts, tuning settings and their cost."""
