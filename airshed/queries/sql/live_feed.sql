-- The readings that enrichment works on, unless a statement puts another feed in their place.
SELECT * FROM readings
