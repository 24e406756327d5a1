-- with clean_history as clean_exports
SELECT * FROM city_baselines
