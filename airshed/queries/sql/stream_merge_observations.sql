SELECT * FROM merge_observations
