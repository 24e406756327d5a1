SELECT * FROM route_enriched
