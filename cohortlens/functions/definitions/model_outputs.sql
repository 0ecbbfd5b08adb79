(
    -- Every saved model's output for every row of the caller's "subjects", which have an id and all features.
    WITH RECURSIVE
    features AS (
        UNPIVOT (
            SELECT
                *,
                (gender = 'Female')::INT AS "gender=Female",
                (gender = 'Male')::INT AS "gender=Male",
                (extracurricular_activities = 'No')::INT AS "extracurricular_activities=No",
                (extracurricular_activities = 'Yes')::INT AS "extracurricular_activities=Yes"
            FROM subjects
        )
        ON $numeric_inputs, improvement_degree, improvement_cgpa, avg_skill, skill_score_total, avg_academic,
            weighted_score, total_experience, academic_skill, skill_experience, employability_score, COLUMNS('=')
        INTO NAME feature VALUE x
    ),
    tree_nodes AS (SELECT model_key, unnest(nodes, recursive := true) FROM saved_models),
    linear_terms AS (SELECT model_key, unnest(terms, recursive := true) FROM saved_models),
    visited AS (
        SELECT model_key, tree_no, node_no, unnest((SELECT list(id) FROM subjects)) AS id
        FROM tree_nodes WHERE node_no = 0
        UNION ALL
        SELECT model_key, tree_no, if(x <= threshold, left_child, right_child), id
        FROM visited JOIN tree_nodes USING (model_key, tree_no, node_no) JOIN features USING (id, feature)
    ),
    parts AS (
        SELECT id, model_key, leaf_value AS part FROM visited JOIN tree_nodes USING (model_key, tree_no, node_no)
        UNION ALL
        SELECT id, model_key, weight * (x - centre) / spread FROM linear_terms JOIN features USING (feature)
    )
    SELECT
        id,
        model_key,
        model_task,
        CASE
            WHEN model_name = 'random_forest' THEN avg(part)
            WHEN model_task = 'classification' THEN 1 / (1 + exp(-(intercept + sum(part))))
            ELSE intercept + sum(part)
        END AS model_output
    FROM parts JOIN saved_models USING (model_key)
    GROUP BY id, model_key, model_task, model_name, intercept
)
