"""Audience and system health reports, implemented as DataFrame transformations."""
