SELECT reason, count(*) AS n_hits, row_number() OVER (ORDER BY count(*) DESC, reason)::INT AS hit_rank
FROM (SELECT unnest(reasons) AS reason FROM {distinct_archive}) WHERE reason IS NOT NULL GROUP BY reason
