-- The training label of each project.
SELECT project_id AS pid, coalesce(alias_name, project_name) AS label
FROM projects
LEFT JOIN project_aliases USING (project_name)
