"""Queries and jobs: listings, shows, ticketing events, reports, graph analytics, sinks."""
