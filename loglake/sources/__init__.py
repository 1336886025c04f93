"""Readers: the CSV landing zone (batch and stream), listings of the lake, and
the tables that describe a lake."""
