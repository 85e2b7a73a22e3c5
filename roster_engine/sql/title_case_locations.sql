SELECT job_location,
    array_to_string(list_transform(
        regexp_extract_all(job_location, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END),
        '') AS title
FROM (SELECT job_location FROM catalog UNION SELECT job_location FROM signups) v
WHERE job_location IS NOT NULL
