-- Valid daily history and valid export records together.
SELECT * FROM screened_days WHERE outcome = 'ACCEPTED' UNION ALL BY NAME SELECT * FROM clean_exports
