-- The flag that the column "score" earns.
CASE WHEN score >= 120 THEN 'STR' WHEN score >= 80 THEN 'High-Risk' WHEN score >= 40 THEN 'Medium' ELSE 'Low' END
