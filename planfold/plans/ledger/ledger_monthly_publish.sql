-- uses: reported_postings
SELECT * REPLACE (coalesce(amount, 0) AS amount)
FROM (SELECT DISTINCT * EXCLUDE (pyl0, pyl1, pyl2, pyl3, pyl4) FROM reported_postings)
