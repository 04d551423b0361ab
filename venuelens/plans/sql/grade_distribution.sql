WITH g AS (SELECT CASE WHEN score IS NULL THEN NULL WHEN score >= 90 THEN 'Grade A' WHEN score >= 75 THEN 'Grade B'
            WHEN score >= 60 THEN 'Grade C' ELSE 'Needs Improvement' END AS grade FROM assessment_scores),
c AS (SELECT grade, count(*) AS students FROM g WHERE grade IS NOT NULL GROUP BY grade),
t AS (SELECT sum(students) AS total FROM c)
SELECT grade, students, round_even((students * 100.0 / total) * 100, 0) / 100.0 AS share_pct FROM c CROSS JOIN t
