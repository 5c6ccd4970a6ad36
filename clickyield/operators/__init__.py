"""DataFrame -> DataFrame transforms: cleaning, dimensions, enrichment,
rollups, the fact, KPIs, insights, quality checks and calendars."""
