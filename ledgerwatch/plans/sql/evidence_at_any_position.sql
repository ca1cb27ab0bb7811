-- Every scalar of the evidence, with * for each position on its path.
SELECT * REPLACE (regexp_replace(path, '\.[0-9]+', '.*', 'g') AS path) FROM {rule_evidence_trail}
