"""Landed inputs: declared schemas, page selection and routing, API response decoding."""
