-- Scores of each run's hold-out.
SELECT * FROM {validation_scores} WHERE fold IS NULL AND grid_point IS NULL
