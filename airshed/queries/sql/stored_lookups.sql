SELECT * FROM lookup_cities
