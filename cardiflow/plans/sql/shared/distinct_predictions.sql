-- Each prediction once.
SELECT DISTINCT * FROM predictions
