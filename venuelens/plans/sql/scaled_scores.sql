SELECT student_id, score, round_even((score * 1.05) * 100, 0) / 100.0 AS scaled_score FROM assessment_scores
