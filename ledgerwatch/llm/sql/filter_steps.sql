-- Every step of every order of the five standard filters, counted from the documents themselves.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            CASE WHEN len(words) < 50 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), steps AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order, step::INT AS step, filter_order[step] AS own,
        '[-' || filter_order[:step - 1] || ']' AS earlier
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) places(step)
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), counted AS (
    SELECT part, filter_order, step, own,
        count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
        count(*) FILTER (NOT gone AND fails_here) AS removed,
        count(*) FILTER (gone AND fails_here) AS redundant,
        count(*) FILTER (fails = own) AS unique_fails,
        count(*) FILTER (NOT gone AND fails_here AND good) AS good_lost,
        count(*) FILTER (NOT gone AND fails_here AND toxic) AS toxic_lost
    FROM (
        SELECT *, regexp_matches(fails, earlier) AS gone, contains(fails, own) AS fails_here
        FROM steps, (SELECT DISTINCT fails FROM judged)
    ) JOIN judged USING (fails)
    GROUP BY ALL
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM counted
