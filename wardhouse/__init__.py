"""Spark jobs that consolidate the operational data of a group of clinics into one warehouse."""

__version__ = "0.1.0"
