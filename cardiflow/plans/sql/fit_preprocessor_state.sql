SELECT feature, if(continuous, 'continuous', 'categorical') AS kind, fill, center, spread, categories
FROM {exam_state} JOIN {features} USING (feature)
