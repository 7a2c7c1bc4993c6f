"""Column functions that clean scraped listing text."""
