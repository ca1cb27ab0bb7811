-- One row per logged score and class.
UNPIVOT {labelled_scores}
ON prob_normal AS Normal, prob_str AS STR_review, prob_suspicious AS Suspicious INTO NAME class_name VALUE score
