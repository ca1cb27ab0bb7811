-- The class that the column "flag" stands for.
CASE WHEN flag = 'STR' THEN 'STR_review' WHEN flag IN ('High-Risk', 'Medium') THEN 'Suspicious' ELSE 'Normal' END
