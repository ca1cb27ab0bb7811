-- Each audit record once, with NaN amounts as null.
SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM audit_archive
