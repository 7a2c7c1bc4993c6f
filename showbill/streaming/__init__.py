"""Structured Streaming versions of the listing, search-cache, ticketing and crawl-progress jobs."""
