"""Market analytics derived from listing history: sale stages, prices, inventory and data quality."""
