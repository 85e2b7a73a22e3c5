SELECT task, replace(lower(task), 'ß', 'ss') AS folded
FROM (SELECT task FROM catalog UNION SELECT task FROM signups) t
WHERE task IS NOT NULL
