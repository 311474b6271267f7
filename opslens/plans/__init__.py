"""Drill plan documents: load, check and flatten whole tables of JSON plans."""
