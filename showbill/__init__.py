"""showbill: Spark jobs that turn landed venue pages and ticketing / music API
responses into clean, enriched show listings and the reports built on them."""

__version__ = "0.1.0"
