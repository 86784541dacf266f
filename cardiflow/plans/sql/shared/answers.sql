-- What each of the enclosing statement's `models` predicts for its `subjects` (id and features).
WITH RECURSIVE model_inputs AS (
    SELECT model_version, generate_subscripts(inputs, 1) AS input_place, unnest(inputs, max_depth := 2)
    FROM models
), filled AS (
    SELECT model_inputs.*, id, coalesce(
        [age, trestbps, chol, thalach, oldpeak, sex, cp, fbs, restecg, exang][place], fill) AS value
    FROM subjects, model_inputs JOIN {features} USING (feature)
), coded AS (
    SELECT model_version, id, list(code ORDER BY input_place) AS x, sum(weight * code) AS weighted
    FROM (
        SELECT *, CASE WHEN len(categories) > 0 THEN coalesce(list_position(categories, value), 0) - 1
                       ELSE (value - center) / spread END AS code
        FROM filled
    )
    GROUP BY ALL
), kernels AS (
    SELECT model_version, id, sum(coef * exp(-gamma * list_distance(x, point) ** 2)) AS kernel_sum
    FROM coded
    JOIN (SELECT model_version, gamma, unnest(vectors, max_depth := 2) FROM models) USING (model_version)
    GROUP BY ALL
), tree_nodes AS (
    SELECT model_version, unnest(nodes, max_depth := 2) FROM models
), walk AS (
    SELECT model_version, id, x, tree, node FROM coded JOIN tree_nodes USING (model_version)
    WHERE node = 0
    UNION ALL
    SELECT model_version, id, x, tree, if(x[input_no + 1] <= threshold, left_node, right_node)
    FROM walk JOIN tree_nodes USING (model_version, tree, node)
    WHERE left_node IS NOT NULL
), votes AS (
    SELECT model_version, id, avg(probability) AS vote
    FROM walk JOIN tree_nodes USING (model_version, tree, node)
    WHERE left_node IS NULL
    GROUP BY ALL
)
SELECT model_version, family, id,
    intercept + if(family = 'svc', kernel_sum, weighted) AS margin,
    CASE family WHEN 'logistic' THEN 1 / (1 + exp(-margin))
                WHEN 'svc' THEN 1 / (1 + exp(sigmoid_a * margin + sigmoid_b))
                ELSE vote END AS p,
    if(family = 'forest', p > 0.5, margin > 0)::INT AS prediction,
    round(1 - p, 4) AS probability_no_disease,
    round(p, 4) AS probability_disease,
    if(prediction = 1, 'Disease', 'No Disease') AS class_name
FROM coded
JOIN (SELECT * EXCLUDE (inputs, vectors, nodes) FROM models) USING (model_version)
LEFT JOIN kernels USING (model_version, id)
LEFT JOIN votes USING (model_version, id)
