"""Listing location data: city names, addresses, geocoding, grid cells and nearest neighbours."""
