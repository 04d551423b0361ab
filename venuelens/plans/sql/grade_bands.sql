SELECT student_id, score, CASE WHEN score IS NULL THEN NULL WHEN score >= 90 THEN 'Grade A' WHEN score >= 75 THEN 'Grade B'
            WHEN score >= 60 THEN 'Grade C' ELSE 'Needs Improvement' END AS grade FROM assessment_scores
