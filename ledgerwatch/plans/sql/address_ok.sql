-- False if the last piece of the column "ip" is a number of 240 or more.
coalesce(TRY_CAST(regexp_extract(trim(split_part(ip, '.', -1), ' '), '^[0-9]+$') AS BIGNUM) < 240, true)
