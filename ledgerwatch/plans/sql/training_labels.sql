WITH labelled AS (
    SELECT tx_id, coalesce(review.label, own_label) AS label,
        CASE WHEN flag_id IS NULL THEN 'audit' ELSE 'review' END AS label_source
    FROM (SELECT tx_id, {label_of_flag} AS own_label FROM {distinct_archive})
    LEFT JOIN {stream_latest_flags} review USING (tx_id)
)
SELECT tx_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_code, label_source,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight
FROM labelled
