"""Data sources: the landing folder, relational databases and paginated JSON APIs."""

from wardhouse.sources.landing import Landing, Site, Sources

__all__ = ["Landing", "Site", "Sources"]
