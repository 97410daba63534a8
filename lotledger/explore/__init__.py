"""Data for the listing explorer: filters, facets, KPIs, tables, details and alerts."""
