-- The features in feature order, with their valid ranges.
SELECT place, feature, place <= 5 AS continuous, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES
    (1, 'age', 1, 120),
    (2, 'trestbps', 50, 250),
    (3, 'chol', 0, 600),
    (4, 'thalach', 50, 250),
    (5, 'oldpeak', 0, 10),
    (6, 'sex', 0, 1),
    (7, 'cp', 1, 4),
    (8, 'fbs', 0, 1),
    (9, 'restecg', 0, 2),
    (10, 'exang', 0, 1)
) AS listed (place, feature, low, high)
