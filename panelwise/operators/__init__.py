"""Calendars, cleaning rules, joins, alignment and regressions."""
