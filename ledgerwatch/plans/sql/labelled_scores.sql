-- The logged scores of archived payments, with their true and predicted class.
SELECT scores.*, label, {likeliest_class} AS predicted
FROM (SELECT DISTINCT * FROM model_scores) scores JOIN {training_labels} USING (tx_id)
