-- Each name in a model's saved project list, with its project if only one has it.
SELECT
    model_id, project_name AS predicted_name, count(*)::INT AS candidate_count,
    CASE WHEN count(*) = 1 THEN min(project_id) END AS pid
FROM model_projects
GROUP BY model_id, project_name
