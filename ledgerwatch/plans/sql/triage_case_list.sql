SELECT row_number() OVER (ORDER BY ts, tx_id)::INT AS row_no, *, count(*) OVER () AS n_matches
FROM {triage_matches} QUALIFY row_no <= 200
