SELECT feature, count(*) AS importance
FROM (SELECT unnest(nodes, max_depth := 2) FROM saved_trees)
WHERE feature IS NOT NULL
GROUP BY feature
