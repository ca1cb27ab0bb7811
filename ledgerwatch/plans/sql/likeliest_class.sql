-- The class with the largest probability; ties go to the first.
CASE greatest(prob_normal, prob_str, prob_suspicious)
    WHEN prob_normal THEN 'Normal' WHEN prob_str THEN 'STR_review' ELSE 'Suspicious' END
