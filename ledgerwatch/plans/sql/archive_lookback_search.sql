WITH records AS (SELECT tx_id, payer_id, row_number() OVER (ORDER BY ts, tx_id) AS row_no FROM {distinct_archive}),
ids AS (SELECT lower(trim(entity_id, ' ')) AS id FROM watchlist WHERE entity_id IS NOT NULL),
searches AS (SELECT DISTINCT unnest([id, right(id, 2), right(id, 4), right(id, 6)]) AS search_text FROM ids)
SELECT search_text, count(row_no) AS n_matches, count(DISTINCT payer_id) AS n_payers,
    arg_min(tx_id, row_no) AS first_tx_id, min(row_no) AS first_row_no, (min(row_no) + 49) // 50 AS first_page_no
FROM searches LEFT JOIN records ON contains(lower(tx_id), search_text) OR contains(lower(payer_id), search_text)
GROUP BY search_text
