"""Cleaning rules and reports for taxi trips, implemented as DataFrame transformations."""
