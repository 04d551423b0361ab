WITH s AS (SELECT median(age) AS a, avg(assessment_score) AS m FROM candidates)
SELECT candidate_id, coalesce(age, a) AS age, coalesce(assessment_score, m) AS assessment_score, category
FROM candidates CROSS JOIN s
